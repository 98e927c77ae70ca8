"""Ready-made jobs: each reads the dataset tables it needs and returns a DataFrame."""

from importlib import resources


def check_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns, if there is one.

    The statements read the dataset tables as views under their table names
    and serve as independent checks of the Spark jobs.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    """Names of the jobs that have a DuckDB check statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
