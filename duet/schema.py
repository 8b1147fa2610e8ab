"""Column vocabulary of the speed-dating tables.

The raw export names survey answers as a stem (the attribute) followed by a
suffix (the perspective). The analysis names spell both out. Everything below
is data, not logic: the mapping is generated from the two small tables.
"""

from __future__ import annotations

# Attribute stems of the raw export and their analysis names, in survey order.
ATTRIBUTE_STEMS = {
    "attr": "attractive",
    "amb": "ambitious",
    "fun": "fun",
    "intel": "intelligent",
    "shar": "shared_interests",
    "sinc": "sincere",
}

# Raw suffixes and the perspective family each one denotes ("" is the scorecard
# given to a partner), in survey order.
PERSPECTIVE_SUFFIXES = {
    "1_1": "looking",
    "4_1": "same",
    "2_1": "opposite",
    "3_1": "yourself",
    "5_1": "others",
    "": "scorecard",
}

ATTRIBUTES = list(ATTRIBUTE_STEMS.values())
# Families rated on five attributes only (no shared_interests).
FIVE_ATTRIBUTE_FAMILIES = ("yourself", "others")
SURVEY_FAMILIES = ("looking", "same", "opposite", "yourself", "others")


def family_columns(family: str) -> list[str]:
    """Analysis names of one perspective family, in attribute order."""
    return [f"{a}_{family}" for a in ATTRIBUTES
            if not (family in FIVE_ATTRIBUTE_FAMILIES and a == "shared_interests")]


def grid_new_name(stem: str, suffix: str) -> str:
    base = ATTRIBUTE_STEMS[stem]
    return base if suffix == "" else f"{base}_{PERSPECTIVE_SUFFIXES[suffix]}"


# Plain survey columns renamed one to one (raw -> analysis).
PLAIN_RENAMES = {
    "mn_sat": "college_sat_score",
    "income": "income_zip_code",
    "exphappy": "expect_happy",
    "expnum": "expect_matches",
    "match_es": "estimated_matches",
    "satis_2": "satisfaction",
}

# Raw flag columns stored as 0/1 integers.
FLAG_COLUMNS = ("gender", "decision", "match_flag", "samerace", "dec_o")
# Raw columns exported as formatted numbers ("1,310.00").
FORMATTED_NUMBER_COLUMNS = ("mn_sat", "tuition", "income", "zipcode")

SCORECARD_COLUMNS = ATTRIBUTES  # rating given to the partner, bare names

# The 53 columns of the typed interaction table, in extract order.
TYPED_COLUMNS: list[str] = (
    ["iid", "age", "gender", "college_sat_score", "income_zip_code", "goal",
     "date_frequency", "go_out", "expect_happy", "expect_matches",
     "estimated_matches", "satisfaction"]
    + [c for fam in SURVEY_FAMILIES for c in family_columns(fam)]
    + ["decision"] + SCORECARD_COLUMNS + ["like_partner", "prob", "pid",
                                          "match_flag", "int_corr", "samerace"]
)

# Non-double types of the typed table; every other column is double.
TYPED_TYPES = {
    "iid": "bigint",
    "pid": "bigint",
    "gender": "boolean",
    "decision": "boolean",
    "match_flag": "boolean",
    "samerace": "boolean",
    "college_sat_score": "smallint",
    "income_zip_code": "bigint",
    "goal": "smallint",
}


def typed_type(column: str) -> str:
    return TYPED_TYPES.get(column, "double")


# Survey answers a participant gives once; the roll-up keeps the first non-null.
SELF_COLUMNS = ["age", "gender", "college_sat_score", "income_zip_code",
                "date_frequency", "go_out", "expect_happy", "expect_matches",
                "estimated_matches", "satisfaction"]
SURVEY_COLUMNS: list[str] = SELF_COLUMNS + [c for fam in SURVEY_FAMILIES for c in family_columns(fam)]

# Ratings a participant received, averaged in the roll-up.
PARTNER_SUFFIX = "_partner"
RECEIVED_COLUMNS = [f"{a}{PARTNER_SUFFIX}" for a in ATTRIBUTES]

# The participant table: key, response, first answers, received means.
ENTITY_COLUMNS: list[str] = ["iid", "match_rate"] + SURVEY_COLUMNS + RECEIVED_COLUMNS


def entity_type(column: str) -> str:
    return "double" if column == "match_rate" else typed_type(column)


def raw_name_of(typed_column: str) -> str:
    """Raw export name of a typed column (inverse of the rename)."""
    inverse = {v: k for k, v in PLAIN_RENAMES.items()}
    if typed_column in inverse:
        return inverse[typed_column]
    for stem in ATTRIBUTE_STEMS:
        for suffix in PERSPECTIVE_SUFFIXES:
            if grid_new_name(stem, suffix) == typed_column:
                return f"{stem}{suffix}"
    return typed_column


# Name endings of the perspective families excluded from default modelling.
DEFAULT_EXCLUDED_ENDINGS = ("_same", "_opposite", "_yourself", "_others")
DEFAULT_DROP_THRESHOLD_PCT = 25.0

# Role names of the cleaning policy.
NUMERIC, BINARY, CATEGORICAL, DROP_FEATURE = "Numeric", "Binary", "Categorical", "Drop Feature"
IMPUTE, DROP = "Impute", "Drop"
