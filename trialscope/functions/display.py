"""Display text of trials: labels, site summaries and detail fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels that do not follow the generic code-to-title rule.
LABEL_OVERRIDES = {
    "NA": "N/A",
    "NIH": "NIH",
    "FED": "Federal",
    "INDIV": "Individual",
    "AMBIG": "Ambiguous",
    "OTHER_GOV": "Other Gov't",
}


def labelize(code: Column) -> Column:
    """Display label of a code: an override, else '_'-separated parts capitalised and spaced."""
    parts = F.split(F.lower(code), "_", -1)
    generic = F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))), " "
    )
    overrides = F.create_map(*[x for k, v in LABEL_OVERRIDES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(overrides, code), generic)


def location_summary(locations: Column) -> Column:
    """'place; place; place (+N more)' over distinct non-empty 'city, state, country' labels."""

    def label(loc):
        parts = F.array(loc["city"], loc["state"], loc["country"])
        kept = F.filter(parts, lambda p: p.isNotNull() & (p != ""))
        return F.array_join(kept, ", ")

    labels = F.array_distinct(F.filter(F.transform(locations, label), lambda s: s != ""))
    k = F.size(labels)
    head = F.array_join(F.slice(labels, 1, 3), "; ")
    return (
        F.when(k == 0, F.lit(""))
        .when(k > 3, F.concat(head, F.lit(" (+"), (k - 3).cast("string"), F.lit(" more)")))
        .otherwise(head)
    )


def _txt(c: Column) -> Column:
    """Field text inside a detail line; a null field prints as 'null'."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def interventions_text(interventions: Column) -> Column:
    return F.array_join(
        F.transform(interventions, lambda i: F.concat(_txt(i["type"]), F.lit(": "), _txt(i["name"]))), "\n"
    )


def locations_text(locations: Column, first: int = 15) -> Column:
    def line(loc):
        return F.concat(
            _txt(loc["facility"]),
            F.lit(" — "),
            _txt(loc["city"]),
            F.lit(", "),
            _txt(loc["state"]),
            F.lit(", "),
            _txt(loc["country"]),
            F.lit(" ("),
            _txt(loc["status"]),
            F.lit(")"),
        )

    return F.array_join(F.transform(F.slice(locations, 1, first), line), "\n")


def outcomes_text(outcomes: Column) -> Column:
    return F.array_join(
        F.transform(outcomes, lambda o: F.concat(_txt(o["measure"]), F.lit(" — "), _txt(o["time_frame"]))), "\n"
    )


def sponsor_text(name: Column, cls: Column) -> Column:
    return F.concat(F.coalesce(name, F.lit("")), F.lit(" ("), F.coalesce(cls, F.lit("")), F.lit(")"))


def yes_no(c: Column, null_text: str | None = "") -> Column:
    out = F.when(c, F.lit("Yes")).when(~c, F.lit("No"))
    return out if null_text is None else F.coalesce(out, F.lit(null_text))
