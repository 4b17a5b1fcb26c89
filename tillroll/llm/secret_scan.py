"""Find passwords, tokens and keys in texts with one automaton for all rules.

The rules are compiled once on the driver into one array of transitions, whose
size depends on the rules alone, and every text is read once, byte by byte.

NULL and empty texts hold no secrets. Repeated rows get the same result each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_automaton import Rule, Scanner

#: Secrets of any service: assigned values, access key ids, long hexadecimal strings.
BASE_RULES = [
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]",
        least=6,
        any_case=True,
    ),
    Rule("access", "AKIA", "[A-Z0-9]", shortest=20),
    Rule("hex", "", "[0-9a-f]", least=24),
]
#: Secrets that show by their form which service they are for.
SERVICE_RULES = [
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", shortest=24),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", shortest=15),
    Rule("private-key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY", "-", shortest=27),
    Rule("web-token", r"eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.]", "[A-Za-z0-9_-]", shortest=20),
]
SPANS = "spans array<struct<kind:string,start:long,end:long>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = (*BASE_RULES, *SERVICE_RULES),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``row``, a struct of the columns ``keep`` (all), with the secrets in each text.

    Adds spans: kind, start and end of each secret in characters, the end behind
    the last one, by start and then in the order of ``rules``. Secrets of one kind
    don't overlap; those of different kinds may.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = scanner.value.find
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end"), match, strict=True)) for match in find(text or "")]
                for text in batch.column("text").to_pylist()
            ]
            spans = pa.array(found, pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch.column("row"), spans], ["row", "spans"])

    given = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col("text"))
    schema = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(search, f"row {schema}, {SPANS}")
