"""Prediction and scoring models for players and games, trained with Spark ML or computed as aggregates."""
