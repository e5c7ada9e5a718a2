"""Fault injection for simulating a job crash between writing and publishing output."""

from contextlib import contextmanager

from gavelmart.sources.files import Folder


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_publishing(monkeypatch, after: int = 0):
    """Let jobs write their files, but raise `Stopped` on every publish beyond the first `after`."""
    original_write_text = Folder.write_text
    allowed_calls = iter(range(after))

    def failing_write_text(*args):
        if next(allowed_calls, None) is None:
            raise Stopped
        original_write_text(*args)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "write_text", failing_write_text)
        yield
