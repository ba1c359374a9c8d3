"""Test doubles for hosted models that record every input text."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

from tramline.narrative.summarizers import Summarizer, make_model_summarizer
from tramline.search.embedders import Embedder, make_model_embedder


class ModelInputRecorder:
    """Records model inputs to files so they can be collected from any worker process."""

    def __init__(self, log_dir: Path) -> None:
        self._folder = log_dir
        self._outage = log_dir / "outage"
        self._seen: set[Path] = set()
        log_dir.mkdir()
        self.fail_on(None)

    def fail_on(self, text: str | None) -> None:
        """Make the models raise on any input containing `text`. Pass None to disable failures."""
        self._outage.write_text(json.dumps(text))

    def loader(self, response_fn):
        log_dir, outage_file = self._folder, self._outage

        def model(texts):
            failure_trigger = json.loads(outage_file.read_text())
            if failure_trigger is not None and any(
                failure_trigger in text for text in texts
            ):
                raise ConnectionError("the model is down")
            (log_dir / f"{uuid.uuid4().hex}.json").write_text(json.dumps(texts))
            return [response_fn(text) for text in texts]

        return lambda: model

    def new_texts(self) -> list[str]:
        """Return the input texts recorded since the last call."""
        new_files = set(self._folder.glob("*.json")) - self._seen
        self._seen |= new_files
        return sorted(
            text for file in new_files for text in json.loads(file.read_text())
        )

    def summarizer(self, name: str = "never-repeats") -> Summarizer:
        return make_model_summarizer(
            name, self.loader(lambda prompt: f"summary {uuid.uuid4().hex}")
        )

    def embedder(self, name: str = "letters") -> Embedder:
        return make_model_embedder(
            name, self.loader(lambda text: [text.count(c) for c in "abcdefms"])
        )
