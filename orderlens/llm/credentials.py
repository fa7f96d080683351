"""Secret detection in text, with proximity matching between the components of a credential.

*Strong* matches are distinctive and are always reported. *Weak* matches, such as a user name, a
short password or a server address, are too common to report on their own. They are reported only
when a complementary match occurs nearby in the same scope: a secret for an identifier or endpoint,
and an identifier or endpoint for a secret. Everything runs as DataFrame operations.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.staging import PassthroughColumns, stage_with_row_ids

PROXIMITY_WINDOW = 200
MIN_ASSIGNED_LENGTH = 6
STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("secret", "identifier", "endpoint")
_SECRET_KINDS = ("assign", "hex", "secret")
_BREAK = "break"


class Rule(NamedTuple):
    """A detection rule whose pattern ends with its only capture group, the value to report.

    ``needs`` is a prefilter: a text must contain at least one of these substrings to match.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...] = ("",)


def _assignment_rule(kind: str, key_regex: str, value_regex: str) -> Rule:
    return Rule(
        kind,
        rf"""(?i:{key_regex})["']?\x20*[:=]\x20*["']?({value_regex})""",
        (":", "="),
    )


_NAME_START = "(?<![a-z])"
_BASE64 = "[A-Za-z0-9+/]"
# Both follow "://" and stop at a slash, so the scan stays linear regardless of their length.
_USER = r"[^\s:/@]++"
_PASSWORD = r"[^\s/@]++"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"

RULES = (
    _assignment_rule(
        "assign", "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
    ),
    Rule("access", "(AKIA[A-Z0-9]{16,})", ("AKIA",)),
    Rule("hex", "([0-9a-f]{24,})"),
    _assignment_rule(
        "secret",
        f"{_NAME_START}(?:pass|passphrase|pwd|pw|pin|key|auth|credentials?)",
        r"""[^\s"',;]{4,}""",
    ),
    Rule(
        "secret",
        f"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64}))"
        f"(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])(?={_BASE64}*[0-9])({_BASE64}{{40}})",
    ),
    Rule("secret", f"://{_USER}:({_PASSWORD})(?=@)", ("://",)),
    _assignment_rule(
        "identifier",
        f"{_NAME_START}(?:user(?:_?name)?|login|uid|account(?:_?(?:name|s?id))?"
        "|(?:client|app|key|user|tenant)_?id)",
        r"[\w.@+-]{3,}",
    ),
    Rule("identifier", f"://({_USER})(?=:{_PASSWORD}@)", ("://",)),
    _assignment_rule(
        "endpoint",
        f"{_NAME_START}(?:host|hostname|server|endpoint)",
        rf"(?!\w+://){_HOST}",
    ),
    Rule("endpoint", f"://(?:{_USER}(?::{_PASSWORD})?@)?({_HOST})", ("://",)),
    # A scope ends at an empty line, a [section] heading or a --- separator.
    Rule(_BREAK, r"(\n)(?=[ \t\r]*\n|\[[^\]\n]{1,80}\]|---)", ("\n",)),
)


def find_secrets(
    docs: DataFrame,
    *,
    reach: int = PROXIMITY_WINDOW,
    keep: Sequence[str] | None = None,
    with_names: bool = False,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each match in the text.

    Offsets are zero-based code point positions, and the end is exclusive. A span covers the value
    but not the key it is assigned to; ``with_names`` extends ``assign`` spans to start at the key.
    Spans are sorted by start, then by kind in ``STRONG_KINDS`` and ``WEAK_KINDS`` order. Assigned
    values shorter than six characters are downgraded to a weak ``secret``. Two matches are linked
    when their values don't overlap and are at most ``reach`` characters apart.

    Rows are processed independently, regardless of ids or duplicates. A null or empty text has no
    spans, and an empty input returns an empty result.
    """
    passthrough = PassthroughColumns(docs, keep)
    spans_df = _with_spans(
        docs.select("text", passthrough.packed), reach, "text", with_names=with_names
    )
    return passthrough.restore(spans_df, "spans")


def redact_secrets(
    docs: DataFrame, *, reach: int = PROXIMITY_WINDOW, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each detected span in the text with ``mask``, merging overlapping spans."""
    passthrough = PassthroughColumns(docs, None, beside=["text"])

    def mask_span(acc: Column, span: Column) -> Column:
        gap = F.substring("text", acc["end"] + 1, span["start"] - acc["end"])
        appended = F.concat(acc["text"], gap, F.lit(mask))
        return F.struct(
            F.when(span["start"] < acc["end"], acc["text"])
            .otherwise(appended)
            .alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    redacted_text = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        mask_span,
        lambda acc: F.concat(acc["text"], F.substr(F.col("text"), acc["end"] + 1)),
    )
    spans_df = _with_spans(docs.select("text", passthrough.packed), reach)
    return passthrough.restore(spans_df.withColumn("text", redacted_text))


def _with_spans(
    docs: DataFrame, reach: int, *drop_cols: str, with_names: bool = False
) -> DataFrame:
    matches = F.concat(*(_matches(rule_id, rule) for rule_id, rule in enumerate(RULES)))
    scanned_df = stage_with_row_ids(
        docs.withColumn("matches", matches).drop(*drop_cols)
    )
    matches_df = _locate_matches(scanned_df)
    findings_df = matches_df.filter("certain").unionByName(_linked(matches_df, reach))
    if with_names:
        findings_df = findings_df.withColumn(
            "start", F.expr("if(kind = 'assign', end - named, start)")
        )
    kind_order = F.array_position(
        F.lit([*STRONG_KINDS, *WEAK_KINDS]), F.col("kind")
    ).alias("order")
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", kind_order, "end", "kind"))),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    spans_df = findings_df.groupBy("row").agg(spans.alias("spans"))
    return scanned_df.join(spans_df, "row", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _matches(rule_id: int, rule: Rule) -> Column:
    """Return each match's value length and its end offset relative to the previous match's end.

    Spark doesn't expose the match offsets, so each match is extracted with its preceding text.
    For ``assign`` rules, ``named`` is the length of the full match, including the key.
    """

    def extract_with_key(segment: Column, value: Column) -> Column:
        return (
            F.regexp_extract(segment, rule.pattern, 0)
            if rule.kind == "assign"
            else value
        )

    text = F.col("text")
    matches = F.zip_with(
        F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?){rule.pattern}"), 0),
        F.regexp_extract_all(text, F.lit(rule.pattern), 1),
        lambda segment, value: F.struct(
            F.lit(rule_id).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.length(segment).alias("advance"),
            F.length(value).alias("length"),
            F.length(extract_with_key(segment, value)).alias("named"),
        ),
    )
    has_match = reduce(or_, map(text.contains, rule.needs)) & text.rlike(rule.pattern)
    return F.when(has_match, matches).otherwise(F.array())


def _locate_matches(scanned_df: DataFrame) -> DataFrame:
    """Return one row per match with its offsets and scope. No window spans multiple documents."""
    doc_window = Window.partitionBy("row")
    end = (
        F.sum("advance")
        .over(Window.partitionBy("row", "rule").orderBy("pos"))
        .cast("int")
    )
    too_short = (F.col("kind") == "assign") & (F.col("length") < MIN_ASSIGNED_LENGTH)
    return (
        scanned_df.filter(F.exists("matches", lambda match: match["kind"] != _BREAK))
        .select("row", F.posexplode("matches"))
        .select("row", "pos", "col.*")
        .repartition("row")
        .withColumns(
            {"end": end, "kind": F.when(too_short, "secret").otherwise(F.col("kind"))}
        )
        .withColumn("start", F.expr("end - length"))
        .withColumn("certain", F.col("kind").isin(*STRONG_KINDS))
        .withColumn(
            "scope",
            F.count_if(F.col("kind") == _BREAK).over(doc_window.orderBy("start")),
        )
        .withColumn(
            "known", F.max("certain").over(Window.partitionBy("row", "start", "end"))
        )
        .filter((F.col("kind") != _BREAK) & F.expr("certain OR NOT known"))
        .select("row", "scope", "kind", "certain", "start", "end", "named")
    )


def _linked(matches_df: DataFrame, reach: int) -> DataFrame:
    """Return weak matches with a complementary match within ``reach``, via a binned range join."""
    bin_size = max(reach, 1)

    def explode_bins(margin: int) -> Column:
        first = f"greatest(start - {margin}, 0) DIV {bin_size}"
        last = f"(end + {margin}) DIV {bin_size}"
        return F.expr(f"explode(sequence({first}, {last}))")

    flagged_df = matches_df.withColumn("is_secret", F.col("kind").isin(*_SECRET_KINDS))
    weak_df = (
        flagged_df.filter("NOT certain")
        .withColumn("stretch", explode_bins(reach))
        .alias("weak")
    )
    other_df = flagged_df.withColumn("stretch", explode_bins(0)).alias("other")
    join_condition = F.expr(
        f"""weak.row = other.row AND weak.scope = other.scope AND weak.stretch = other.stretch
        AND weak.is_secret != other.is_secret
        AND greatest(weak.start - other.end, other.start - weak.end) BETWEEN 0 AND {reach}"""
    )
    return weak_df.join(other_df, join_condition, "left_semi").select(
        matches_df.columns
    )
