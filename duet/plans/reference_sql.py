"""Building blocks of the DuckDB statements that state what the jobs return.

The statements are plain SQL over the input tables registered as views under
their own names (``speed_dates``, ``dating_policy``, ``date_scenarios``). They
are test material: each job's module holds the statement for that job, built
from these fragments, and the tests compare both engines row for row.
"""

from __future__ import annotations

from duet import schema
from duet.sources.ingest import TYPED_CODES, TYPED_FLAGS, TYPED_FORMATTED

_DUCK_TYPES = {"bigint": "BIGINT", "smallint": "SMALLINT", "boolean": "BOOLEAN", "double": "DOUBLE"}


def _typed_sql_expr(new_name: str) -> str:
    raw = schema.raw_name_of(new_name)
    to_type = _DUCK_TYPES[schema.typed_type(new_name)]
    if raw in TYPED_FORMATTED:
        return f"CAST(regexp_replace(replace({raw}, ',', ''), '\\.00$', '') AS {to_type}) AS {new_name}"
    if raw in TYPED_FLAGS:
        return f"CAST({raw} AS BOOLEAN) AS {new_name}"
    if raw in TYPED_CODES:
        return f"CAST({raw} AS {to_type}) AS {new_name}"
    if to_type == "DOUBLE":
        return f"CASE WHEN isnan({raw}) THEN NULL ELSE CAST({raw} AS DOUBLE) END AS {new_name}"
    return f"CAST({raw} AS {to_type}) AS {new_name}"


# The typed interaction table: one row per raw scorecard, 53 columns.
TYPED_SELECT_SQL = "SELECT " + ", ".join(_typed_sql_expr(c) for c in schema.TYPED_COLUMNS) + " FROM speed_dates"

# Each scorecard with the reverse scorecard's decision and ratings.
PAIRED_SELECT_SQL = (
    "SELECT r.iid, r.pid, r.decision, r.attractive, "
    + ", ".join(f"s.{c} AS {c}_partner" for c in ["decision"] + schema.SCORECARD_COLUMNS + ["like_partner"])
    + ", s.iid IS NOT NULL AS reciprocated"
    + " FROM typed r LEFT JOIN typed s ON s.iid = r.pid AND s.pid = r.iid"
)

RECEIVED_SELECT_SQL = (
    "SELECT iid, avg(CAST(decision_partner AS INTEGER)) AS match_rate, "
    + ", ".join(f"avg({c}) AS {c}" for c in schema.RECEIVED_COLUMNS)
    + " FROM paired WHERE iid IS NOT NULL GROUP BY iid"
)

FIRSTS_SELECT_SQL = (
    "SELECT iid, "
    + ", ".join(f"first({c} ORDER BY pid ASC NULLS LAST, {c} ASC) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                for c in schema.SURVEY_COLUMNS)
    + " FROM typed WHERE iid IS NOT NULL GROUP BY iid"
)

# The participant table as a CTE list; ends with ``entities``.
ENTITY_CTES_SQL = (
    f"typed AS ({TYPED_SELECT_SQL}), paired AS ({PAIRED_SELECT_SQL}), "
    f"received AS ({RECEIVED_SELECT_SQL}), firsts AS ({FIRSTS_SELECT_SQL}), "
    "entities AS (SELECT " + ", ".join(
        ("f." if c in schema.SURVEY_COLUMNS or c == "iid" else "r.") + c for c in schema.ENTITY_COLUMNS)
    + " FROM firsts f JOIN received r USING (iid))"
)
