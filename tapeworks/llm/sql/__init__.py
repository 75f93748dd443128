"""What corpus queries return, stated in DuckDB SQL over ``documents`` and ``pages``. Tests compare the two."""

from importlib.resources import files


def statement(query: str) -> str:
    """The statement of the query of that name. It aims to be obviously right, not to scale."""
    return (files(__name__) / f"{query}.sql").read_text(encoding="utf-8")
