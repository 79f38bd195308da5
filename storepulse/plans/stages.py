"""Run a multi-stage job, optionally resuming from a given stage."""

from collections.abc import Callable, Mapping


def run_stages(
    stages: Mapping[str, Callable[[], object]], start_at: str | None
) -> None:
    """Run the stages in order, skipping those before `start_at`."""
    names = list(stages)
    if start_at is not None and start_at not in names:
        raise ValueError(f"There is no stage {start_at!r}; choose one of {names}.")
    for name in names[names.index(start_at) if start_at else 0 :]:
        stages[name]()
