"""DuckDB SQL stating the expected result for the jobs in ``lakestrata.jobs``, one file per job.

Each file states, over the raw tables registered as views under their own names, what
the job of the same name returns with its default parameters. The tests run both and
compare the rows; the SQL is an independent statement of the result, not how the job
computes it. ``{job_name}`` in a file stands for the rows of that job.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"(?<!\{)\{([a-z_]+)\}", lambda m: f"({load(m[1])})", text)
