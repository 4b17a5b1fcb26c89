"""DataFrame-to-DataFrame operators: the platform's reports, checks and jobs.

Every operator works on all merchants at once; ``user_id`` (the merchant)
leads every grouping, join and ranking key.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statement(name: str) -> str:
    """Plain SQL restating what the report ``name`` computes, kept as
    ``<name>.sql`` beside the operators. These statements are independent
    checks of the DataFrame operators, written over tables named as in the
    platform schema; the operators never call them."""
    return (_HERE / f"{name}.sql").read_text()


def sql_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
