"""List the parts in a keyed table's date partition, resolve the active ones and select parts for compaction."""

import re
import uuid
from dataclasses import dataclass

from playtally.sources.files import Location

PART_COLUMN = "part"
MAX_PARTS = 8

_RUN_ID = uuid.uuid4().hex[:12]
_PART_NAME_PATTERN = re.compile(rf"{PART_COLUMN}=(\d+)-(\d+)-(new|changed)-(\w+)")


@dataclass(frozen=True, order=True)
class Part:
    """An immutable directory containing the rows from writes ``first`` through ``last``.

    ``replaces`` indicates whether its keys may overlap with earlier parts. ``run`` identifies the writer process.
    """

    last: int
    first: int
    replaces: bool
    run: str = _RUN_ID

    @property
    def label(self) -> str:
        """The value of the ``part`` column. Later parts sort higher."""
        return f"{self.last:012d}-{self.first}-{'changed' if self.replaces else 'new'}-{self.run}"


FIRST_PART = Part(1, 1, replaces=False)


def _drop_superseded_parts(parts: list[Part]) -> list[Part]:
    """Drop parts whose writes are covered by a later part. ``parts`` must be sorted in ascending order."""
    active_parts: list[Part] = []
    for part in reversed(parts):
        if (
            not active_parts
            or not active_parts[-1].first <= part.last < active_parts[-1].last
        ):
            active_parts.append(part)
    return active_parts[::-1]


class DatePartition:
    """A snapshot of one date partition. Files placed directly in its directory by external writers count as write 0."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        names = folder.names()
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, names))
        self._all = sorted(
            Part(int(match[1]), int(match[2]), match[3] == "changed", match[4])
            for match in matches
        )
        self.parts = _drop_superseded_parts(self._all)
        candidates = [] if self.parts and self.parts[0].first == 0 else names
        self.plain_files = [
            f"{folder.path}/{name}"
            for name in candidates
            if not name.startswith((f"{PART_COLUMN}=", "_", "."))
        ]
        self.last_write = max((part.last for part in self.parts), default=0)

    def path_of(self, part: Part) -> str:
        return f"{self.folder.path}/{PART_COLUMN}={part.label}"

    def location_of(self, part: Part) -> Location:
        return Location(self.folder.spark, self.path_of(part))

    def has_rows(self) -> bool:
        return bool(self.plain_files) or any(
            self.location_of(part).size() for part in self.parts
        )

    def parts_to_merge(self) -> list[Part]:
        """Select parts for compaction, or none if there are at most ``MAX_PARTS``.

        The selection runs from the oldest part that is no larger than all later parts combined through to the newest,
        and always includes the last two. This limits write amplification: a large part is rewritten only after an
        equal amount of new data has been written, so each row is rewritten only a few times.
        """
        if len(self.parts) <= MAX_PARTS:
            return []
        sizes = [self.location_of(part).size() for part in self.parts]
        start = next(
            (
                index
                for index, size in enumerate(sizes[:-2])
                if size <= sum(sizes[index + 1 :])
            ),
            -2,
        )
        return self.parts[start:]

    def standing_for(self, parts: list[Part]) -> Part:
        """Return the compacted part that will supersede ``parts``, which must be the most recent parts."""
        return Part(
            self.last_write + 1, parts[0].first, any(part.replaces for part in parts)
        )

    def unused(self) -> list[Part]:
        """Return the superseded parts, which new reads skip."""
        return sorted(set(self._all).difference(self.parts))

    def remove_own_superseded(self) -> None:
        """Delete parts superseded at least ``MAX_PARTS`` writes ago. The delay gives in-flight reads time to finish.

        Only parts written by this process are deleted. Cleanup of earlier runs is left to the table's operator.
        """
        old_parts = [
            part for part in self._all if part.last <= self.last_write - MAX_PARTS
        ]
        for part in set(old_parts).difference(_drop_superseded_parts(old_parts)):
            if part.run == _RUN_ID:
                self.location_of(part).remove()
