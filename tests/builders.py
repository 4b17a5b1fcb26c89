"""Build small table bundles from Python rows, for tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import frames

AS_OF = datetime(2025, 12, 31, 12, 0, 0)


def day(n: int, hour: int = 10) -> datetime:
    """A time ``n`` days from the report date (negative is earlier)."""
    return datetime(2025, 12, 31, hour) + timedelta(days=n)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def bundle(spark, **rows):
    """A Tables bundle; every table not given is empty."""
    out = {}
    for name, schema in SCHEMAS.items():
        data = []
        for r in rows.get(name, []):
            full = {f.name: r.get(f.name) for f in schema.fields}
            for f in schema.fields:
                if f.dataType.typeName() == "decimal" and full[f.name] is not None:
                    full[f.name] = money(full[f.name])
            data.append(tuple(full[f.name] for f in schema.fields))
        out[name] = spark.createDataFrame(data, schema)
    return frames(spark, out)
