"""Fake service clients. Calls are recorded on disk because the clients run in other processes."""

from __future__ import annotations

import json
import sys
import uuid
from collections import Counter
from pathlib import Path

from pyspark import cloudpickle

from prosemill.services.calls import CallLimits

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAST_CALL_LIMITS = CallLimits(
    tasks=3, threads_per_task=2, attempts=2, retry_seconds=0.0
)


class CallRecorder:
    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir(parents=True, exist_ok=True)

    def connect(self):
        return self

    def note(self, call: str) -> None:
        (self.folder / f"{call} {uuid.uuid4().hex}").touch()

    def calls(self) -> Counter:
        return Counter(file.name.rsplit(" ", 1)[0] for file in self.folder.iterdir())


class FakeModel(CallRecorder):
    """Fake model client whose reply depends on the first word of the article.

    ``flaky`` times out twice, and ``torn`` returns truncated JSON once.
    """

    def __call__(self, prompt: str) -> str:
        first_word = prompt.split("<article>")[1].split()[0]
        self.note(first_word)
        if first_word == "flaky" and self.calls()[first_word] <= 2:
            raise TimeoutError("no answer")
        reply = json.dumps(
            {"reasoning": "made up", "answer": first_word in ("yes", "flaky", "torn")}
        )
        return (
            reply[:20]
            if first_word == "torn" and self.calls()[first_word] == 1
            else reply
        )


class FakeOcr(CallRecorder):
    """Fake OCR client whose behavior depends on the file name.

    Until ``recovered`` is set, ``slow`` stays in progress and ``lost`` fails to download.
    """

    recovered = False

    def submit(self, name: str, content: bytes, options: dict) -> str:
        job_id = name.removesuffix(".pdf")
        self.note(f"submit {job_id}")
        has_expected_options = options == {
            "conversion_formats": {"md": True},
            "rm_spaces": True,
        }
        is_accepted = (
            has_expected_options and content.startswith(b"%PDF") and job_id != "refused"
        )
        return json.dumps({"pdf_id": job_id} if is_accepted else {"error": "refused"})

    def status(self, pdf_id: str) -> str:
        self.note(f"poll {pdf_id}")
        is_first_poll = self.calls()[f"poll {pdf_id}"] == 1
        if (pdf_id == "slow" and not self.recovered) or (
            pdf_id == "queued" and is_first_poll
        ):
            return '{"status": "working"}'
        return (
            '{"status": "error"}' if pdf_id == "broken" else '{"status": "completed"}'
        )

    def fetch(self, pdf_id: str) -> str:
        self.note(f"fetch {pdf_id}")
        if pdf_id == "lost" and not self.recovered:
            raise ConnectionError("404")
        return f"# Text of\n{pdf_id} [1]"
