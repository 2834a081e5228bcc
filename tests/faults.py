"""Read errors that are made up for the tests and raised within tasks."""

from dataclasses import dataclass, field
from pathlib import Path
from unittest.mock import patch

from footfall.sources import object_store
from footfall.tasks import map_batches


@dataclass
class ReadFaultInjector:
    """Notes in ``log`` each file that a task opens, and lets chosen ones fail after their first block."""

    log: Path
    faults: dict[str, tuple[OSError, float]] = field(default_factory=dict)

    def fail(self, name, error, times=float("inf")):
        self.faults[name] = error, self.opened().count(name) + times

    def heal(self):
        self.faults.clear()
        self.log.write_text("")

    def opened(self):
        return sorted(self.log.read_text().splitlines())

    def map_batches(self, rows, function, *rest):
        def with_faults(*arguments):
            read_blocks = object_store.read_blocks
            with patch.object(
                object_store,
                "read_blocks",
                lambda *file: self._read(read_blocks, *file),
            ):
                yield from function(*arguments)

        return map_batches(rows, with_faults, *rest)

    def _read(self, read_blocks, system, path):
        name = Path(path).name
        with self.log.open("a") as log:
            log.write(f"{name}\n")
        error, until = self.faults.get(name, (None, 0))
        for block in read_blocks(system, path):
            yield block
            if self.opened().count(name) <= until:
                raise error
