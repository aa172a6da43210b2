"""Adding up arrays over the tasks of a barrier stage.

Each exchange of the barrier itself takes a second, far longer than the work
between two of them. So the tasks pass their arrays on as small files in the
shared work folder. Where Python doesn't reach that folder, the barrier serves.
"""

from __future__ import annotations

import base64
import time
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import BarrierTaskContext


class Exchange:
    """One task's side of the exchange; ``folder`` is new for each fit, and its maker removes it."""

    def __init__(self, context: BarrierTaskContext, folder: str):
        self.context, self.share, self.number = context, context.partitionId(), 0
        mine = uuid.uuid4().hex
        try:
            files, self.folder = fs.FileSystem.from_uri(folder)
            files.create_dir(self.folder)
            self._write(files, mine, b"")
        except (OSError, ValueError, NotImplementedError):
            files = None
        names = context.allGather(mine)
        # A stage that starts again has names of its own.
        self.run, self.tasks = names[0], len(names)
        seen = files is not None and all(
            found.type == fs.FileType.File for found in files.get_file_info([f"{self.folder}/{name}" for name in names]))
        answers = context.allGather("yes" if seen else "no")
        self.files = files if all(answer == "yes" for answer in answers) else None

    def _name(self, share: int, number: int) -> str:
        return f"{self.run}-{number}-{share}"

    def _write(self, files: fs.FileSystem, name: str, content: bytes) -> None:
        path = f"{self.folder}/{name}"
        with files.open_output_stream(f"{path}.part") as out:
            out.write(content)
        files.move(f"{path}.part", path)

    def _read(self, share: int) -> pa.Buffer:
        wait = 0.0005
        while True:
            try:
                with self.files.open_input_file(f"{self.folder}/{self._name(share, self.number)}") as found:
                    return found.read_buffer()
            except FileNotFoundError:
                time.sleep(wait)
                wait = min(2 * wait, 0.05)

    def add_up(self, mine: np.ndarray) -> np.ndarray:
        """The sum of what all tasks give, the same in every task."""
        mine = np.ascontiguousarray(mine, np.float64)
        if self.files is None:
            sent = [base64.b64decode(s) for s in self.context.allGather(base64.b64encode(mine.tobytes()).decode())]
        else:
            self.number += 1
            self._write(self.files, self._name(self.share, self.number), mine.tobytes())
            sent = [self._read(share) for share in range(self.tasks)]
            # Who has written this time has read all files of the last time.
            if self.number > 1:
                self.files.delete_file(f"{self.folder}/{self._name(self.share, self.number - 1)}")
        return sum(np.frombuffer(s) for s in sent).reshape(mine.shape)
