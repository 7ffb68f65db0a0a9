"""Reference SQL that states what a job returns, for testing the Spark plans.

Each ``<job>.sql`` file beside this module is plain DuckDB SQL over the input
tables registered as views under their own names.  Jobs whose result is not fixed
by a rule (fitted models, approximate sketches, written caches) have none.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("wardline.plans")
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
