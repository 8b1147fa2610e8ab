"""Display labels for columns, model features and attribute families."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Role prefixes that feature preparation puts in front of prepared feature names.
ROLE_PREFIXES = ("numeric__", "binary__", "categorical__")
_ROLE_PREFIX_PATTERN = "^(" + "|".join(ROLE_PREFIXES) + ")"

MALE_LABEL, FEMALE_LABEL, ALL_LABEL = "Male", "Female", "All"


def boolean_label(flag: Column, true_label: str = MALE_LABEL, false_label: str = FEMALE_LABEL) -> Column:
    """Flag -> label; NULL stays NULL."""
    return F.when(flag, F.lit(true_label)).when(~flag, F.lit(false_label))


def title_words(text: Column) -> Column:
    """'shared_interests' -> 'Shared Interests' (each word capitalised, rest lower)."""
    return F.initcap(F.translate(text, "_", " "))


def sentence_label(text: Column) -> Column:
    """'shared_interests' -> 'Shared interests' (first letter only)."""
    spaced = F.translate(text, "_", " ")
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.lower(spaced.substr(F.lit(2), F.length(spaced))))


def model_feature_label(name: Column) -> Column:
    """'numeric__attractive_partner' -> 'Attractive Partner'."""
    return title_words(F.regexp_replace(name, _ROLE_PREFIX_PATTERN, ""))


def display_name(column: str) -> str:
    """'college_sat_score' -> 'College Sat Score' (for wide-table headers)."""
    return " ".join(w[:1].upper() + w[1:].lower() for w in column.replace("_", " ").split(" "))


def model_feature_label_text(name: str) -> str:
    for prefix in ROLE_PREFIXES:
        if name.startswith(prefix):
            name = name[len(prefix):]
            break
    return display_name(name)
