"""DataFrame-to-DataFrame operators. They reference no storage paths and write only scratch tables."""
