"""Lexicon sentiment scoring as Spark column expressions.

The score follows the rule-based model of Hutto and Gilbert (ICWSM 2014):
each token takes its lexicon valence, then five rules adjust it (capitals,
degree words, negation, a contrastive "but", and exclamation and question
marks), the adjusted valences are summed and the sum is normalised into
[-1, 1].  Every constant is a field of ``ValenceRules``; the words and their
valences come from tables, so the scorer holds no vocabulary of its own.

The lexicon is compiled into map literals (hash-bucketed when large, since a
map lookup scans its keys), so scoring is one projection evaluated in the
JVM: no join, no shuffle and no Python worker.  A dictionary beyond the
compile cap stays a table: the distinct texts' tokens are joined to it,
regrouped per text and joined back, and the same rule expression runs over
the entries found.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.bounded import TooLarge, collect_bounded
from voxtally.functions.text import (
    ASCII_PUNCTUATION,
    count_char,
    has_bare_edge,
    sentiment_tokens,
    split_white_space,
    strip_punctuation,
)

MAX_LEXICON = 200_000
MAX_MODIFIERS = 10_000
# Keys per bucket when a lexicon is split into several map literals.
BUCKET_KEYS = 16


@dataclass(frozen=True)
class ValenceRules:
    """Constants of the valence rules."""

    caps_boost: float = 0.733          # all-capital lexicon word in mixed-case text
    degree_decay: tuple[float, ...] = (1.0, 0.95, 0.9)  # degree word 1, 2, 3 tokens back
    negation_window: int = 3           # negators among this many previous tokens
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclaim_step: float = 0.292
    exclaim_max: int = 4
    question_step: float = 0.18        # per ? when there are two or three
    question_many: float = 0.96        # when there are more than three
    alpha: float = 15.0                # normalisation s / sqrt(s^2 + alpha)
    digits: int = 4


ENTRY_TYPE = "struct<v:double,d:double,n:double>"


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    """A Spark SQL double literal of exactly ``value``."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


class _Lookup:
    """Token to ``STRUCT<v, d, n>`` (valence, degree weight, negation
    factor), compiled into map literals, one per hash bucket."""

    def __init__(self, entries: dict[str, tuple[float, float, float, int]]):
        n = len(entries)
        self.buckets = max(1, math.ceil(n / BUCKET_KEYS)) if n > 4 * BUCKET_KEYS else 1
        groups: list[list[tuple[str, tuple[float, float, float]]]] = [
            [] for _ in range(self.buckets)]
        for key, (v, d, neg, h) in entries.items():
            groups[h % self.buckets].append((key, (v, d, neg)))
        self.maps = [self._map(g) for g in groups]

    @staticmethod
    def _map(pairs: list[tuple[str, tuple[float, float, float]]]) -> Column:
        """One map literal, parsed from SQL text in a single call."""
        if not pairs:
            return F.create_map().cast(f"map<string,{ENTRY_TYPE}>")
        items = ", ".join(
            f"{sql_string(key)}, named_struct('v', {sql_double(v)}, 'd', {sql_double(d)}, "
            f"'n', {sql_double(neg)})"
            for key, (v, d, neg) in sorted(pairs))
        return F.expr(f"map({items})")

    def get(self, token: Column) -> Column:
        """The entry of ``token``, or NULL when it is in no dictionary."""
        if self.buckets == 1:
            return F.try_element_at(self.maps[0], token)
        bucket = F.pmod(F.xxhash64(token), F.lit(self.buckets)).cast("int") + 1
        return F.try_element_at(F.try_element_at(F.array(*self.maps), bucket), token)


def _dictionary_rows(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Both dictionaries as ``token, value, kind`` rows (``kind`` NULL for
    lexicon rows), tokens in lower case."""
    def shaped(df: DataFrame, kind) -> DataFrame:
        return df.select(F.lower("token").alias("token"), F.col("value").cast("double").alias("value"),
                         kind.cast("string").alias("kind"))
    return (shaped(lexicon.select("token", F.col("valence").alias("value")), F.lit(None))
            .unionByName(shaped(modifiers.select("token", "kind", F.col("weight").alias("value")),
                                F.col("kind"))))


def _entry_table(rows: DataFrame) -> DataFrame:
    """One ``token, scored, entry STRUCT<v, d, n>`` row per dictionary token,
    for dictionaries too large to compile; ``scored`` marks lexicon words."""
    def value_of(kind: Column) -> Column:
        return F.max(F.when(kind, F.col("value")))
    kind = F.col("kind")
    return (rows.where(F.col("token").isNotNull() & F.col("value").isNotNull())
            .groupBy("token")
            .agg(F.bool_or(kind.isNull()).alias("scored"),
                 F.struct(F.coalesce(value_of(kind.isNull()), F.lit(0.0)).alias("v"),
                          F.coalesce(value_of(kind == "degree"), F.lit(0.0)).alias("d"),
                          F.coalesce(value_of(kind == "negator"), F.lit(1.0)).alias("n"))
                 .alias("entry")))


def _is_kept_whole(token: str) -> bool:
    """Whether a lexicon token begins or ends with ASCII punctuation and can
    occur in a text, where white space parts tokens."""
    return (token != "" and (token[0] in ASCII_PUNCTUATION or token[-1] in ASCII_PUNCTUATION)
            and not set(token) & set(" \t\r\n\x0b\f"))


@dataclass
class Lexicon:
    """Word valences, degree words and negators, with the rule constants."""

    entries: _Lookup | None
    rules: ValenceRules = field(default_factory=ValenceRules)
    stage_cache: dict = field(default_factory=dict, repr=False, compare=False)
    # Lexicon tokens that punctuation stripping would destroy, like ``:)``.
    whole: tuple[str, ...] = ()
    # ``token, scored, entry`` rows when the dictionaries are too large to compile.
    table: DataFrame | None = field(default=None, repr=False, compare=False)

    @classmethod
    def from_tables(cls, lexicon: DataFrame, modifiers: DataFrame,
                    rules: ValenceRules | None = None,
                    max_compiled: int = MAX_LEXICON + MAX_MODIFIERS) -> "Lexicon":
        """``lexicon``: ``token, valence``; ``modifiers``: ``token, kind,
        weight`` with kind ``degree`` or ``negator``.  Tokens are matched in
        lower case.  Up to ``max_compiled`` rows are read with one capped
        collect and compiled into the plan; beyond it the dictionaries stay
        a table that scoring joins."""
        rows = _dictionary_rows(lexicon, modifiers)
        try:
            collected = collect_bounded(rows.withColumn("h", F.xxhash64("token")), max_compiled,
                                        "sentiment_lexicon and sentiment_modifiers")
        except TooLarge:
            return cls(None, rules or ValenceRules(), table=_entry_table(rows))
        entries: dict[str, list] = {}
        whole = set()
        for r in collected:
            if r["token"] is None or r["value"] is None:
                continue
            if r["kind"] is None and _is_kept_whole(r["token"]):
                whole.add(r["token"])
            entry = entries.setdefault(r["token"], [0.0, 0.0, 1.0, r["h"]])
            if r["kind"] is None:
                entry[0] = r["value"]
            elif r["kind"] == "degree":
                entry[1] = r["value"]
            elif r["kind"] == "negator":
                entry[2] = r["value"]
        return cls(_Lookup({k: tuple(v) for k, v in entries.items()}), rules or ValenceRules(),
                   whole=tuple(sorted(whole)))


def _normalise(s: Column, rules: ValenceRules) -> Column:
    return F.round(s / F.sqrt(s * s + F.lit(rules.alpha)), rules.digits)


def _settled(total: Column) -> Column:
    """A sum of valences without the rounding error of its additions, so that
    valences that cancel give exactly 0 and take no boost."""
    return F.round(total, 9)


def _punctuation_boost(text: Column, rules: ValenceRules) -> Column:
    exclaims = F.least(count_char(text, "!"), F.lit(rules.exclaim_max))
    questions = count_char(text, "?")
    question_boost = (F.when(questions > 3, F.lit(rules.question_many))
                      .when(questions >= 2, questions * F.lit(rules.question_step))
                      .otherwise(F.lit(0.0)))
    return exclaims * F.lit(rules.exclaim_step) + question_boost


def _token_stages(text: str, lexicon: Lexicon) -> list[tuple[str, Column]]:
    """The tokens of ``text``, and the dictionary entry of each."""
    if lexicon.entries is not None:
        return [("_vx_tok", sentiment_tokens(F.col(text), lexicon.whole)),
                ("_vx_ent", F.transform(F.col("_vx_tok"), lambda t: lexicon.entries.get(F.lower(t))))]

    def piece(p: Column, i: Column) -> Column:
        whole = F.try_element_at(F.col(WHOLE), i)
        return F.struct(F.when(whole.isNotNull(), p).otherwise(strip_punctuation(p)).alias("token"),
                        F.coalesce(whole, F.try_element_at(F.col(FOUND), i)).alias("entry"))

    pieces = F.filter(F.transform(split_white_space(text), piece), lambda p: p["token"] != "")
    return [("_vx_pieces", pieces), ("_vx_tok", F.col("_vx_pieces.token")), ("_vx_ent", F.col("_vx_pieces.entry"))]


def _rule_stages(lexicon: Lexicon) -> list[tuple[str, Column]]:
    """Columns computing the rule-adjusted valence sum of a text from its
    tokens and their dictionary entries.

    Each token's adjusted valence reads the entries of the tokens before it
    by index.  The per-row facts (does the text have a lower-case letter,
    where is the first contrast word) stay outside the per-token lambdas:
    the capitals boost is summed apart and added once per row.
    """
    r = lexicon.rules
    tok, ent, contrast, parts = "_vx_tok", "_vx_ent", "_vx_contrast", "_vx_parts"
    zero = F.lit(0.0)

    def adjusted(t: Column, i: Column) -> Column:
        entries = F.col(ent)
        v = F.coalesce(F.get(entries, i)["v"], zero)
        boost = zero
        for back, decay in enumerate(r.degree_decay, start=1):
            boost = boost + F.coalesce(F.get(entries, i - back)["d"], zero) * F.lit(decay)
        flip = F.lit(1.0)
        for back in range(1, r.negation_window + 1):
            flip = flip * F.coalesce(F.get(entries, i - back)["n"], F.lit(1.0))
        position, first = i + 1, F.col(contrast)
        factor = (F.when(first == 0, F.lit(1.0))
                  .when(position < first, F.lit(r.before_contrast))
                  .when(position > first, F.lit(r.after_contrast))
                  .otherwise(F.lit(1.0)))
        scale = F.signum(v) * flip * factor
        shouting = t.rlike("\\p{L}") & ~t.rlike("\\p{Ll}")
        return F.when(v != 0, F.struct(
            (scale * (F.abs(v) + boost)).alias("base"),
            F.when(shouting, scale * F.lit(r.caps_boost)).otherwise(zero).alias("caps")))

    def add(acc: Column, x: Column) -> Column:
        return F.struct((acc["base"] + F.coalesce(x["base"], zero)).alias("base"),
                        (acc["caps"] + F.coalesce(x["caps"], zero)).alias("caps"))

    start = F.struct(zero.alias("base"), zero.alias("caps"))
    return [
        (contrast, F.array_position(F.transform(F.col(tok), F.lower), F.lit(r.contrast_word))),
        (parts, F.aggregate(F.transform(F.col(tok), adjusted), start, add)),
    ]


def sentiment_stages(text: str, out: str, lexicon: Lexicon,
                     rules_on: bool = True) -> list[tuple[str, Column]]:
    """The columns that ``score_sentiment`` adds, in order, as
    ``(name, expression)`` pairs; built once per lexicon and reused, since
    building a large expression costs more than applying it to a small
    micro-batch."""
    key = (text, out, rules_on)
    if key in lexicon.stage_cache:
        return lexicon.stage_cache[key]
    r = lexicon.rules
    parts, total = "_vx_parts", "_vx_total"
    tokens = _token_stages(text, lexicon)
    if not rules_on:
        plain = F.aggregate(F.transform(F.col("_vx_ent"), lambda e: F.coalesce(e["v"], F.lit(0.0))),
                            F.lit(0.0), lambda acc, v: acc + v)
        stages = [*tokens, (total, _settled(plain)),
                  (out, F.when(F.col(text).isNotNull(), _normalise(F.col(total), r)))]
    else:
        s = F.col(total)
        boosted = F.when(s != 0, F.signum(s) * (F.abs(s) + _punctuation_boost(F.col(text), r))
                         ).otherwise(F.lit(0.0))
        stages = [
            *tokens,
            *_rule_stages(lexicon),
            (total, _settled(F.col(parts)["base"] + F.when(
                F.col(text).rlike("\\p{Ll}"), F.col(parts)["caps"]).otherwise(F.lit(0.0)))),
            (out, F.when(F.col(text).isNotNull(), _normalise(boosted, r))),
        ]
    lexicon.stage_cache[key] = stages
    return stages


# Per text, the dictionary entries of its pieces keyed by position: of pieces
# that are lexicon words as they stand, and of those without the punctuation at
# their ends (table-backed dictionaries only).
WHOLE, FOUND = "_vx_whole", "_vx_found"
_STAGE_COLUMNS = ("_vx_tok", "_vx_ent", "_vx_contrast", "_vx_parts", "_vx_total", "_vx_pieces", WHOLE, FOUND)


def _found_entries(df: DataFrame, text: str, table: DataFrame) -> DataFrame:
    """``df`` with ``WHOLE`` and ``FOUND``, both ``MAP<INT, entry>``: the
    pieces of ``text`` that are in the dictionary table, by position.

    Scores depend on the text alone, so the work is done once per distinct
    text: a hot text that fills a third of the rows is one row after the
    map-side de-duplication.  Pieces meet the dictionary in a shuffle join
    (adaptive execution splits hot tokens), entries regroup per text, whose
    group is bounded by the text's own tokens, and the maps join back.
    """
    key = "_vx_text"
    texts = df.select(F.col(text).alias(key)).where(F.col(key).isNotNull()).distinct()
    pieces = texts.select(key, F.posexplode(split_white_space(key)).alias("_vx_pos", "piece"))
    forms = pieces.select(key, "_vx_pos", F.inline(F.array(
        F.struct(F.lit(False).alias("whole"), F.lower(strip_punctuation("piece")).alias("token")),
        F.when(has_bare_edge("piece"), F.struct(F.lit(True).alias("whole"), F.lower("piece").alias("token"))))))

    def entries(whole: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.when(whole, F.struct("_vx_pos", "entry"))))

    found = (forms.join(table, "token").where(~F.col("whole") | F.col("scored")).groupBy(key)
             .agg(entries(F.col("whole")).alias(WHOLE), entries(~F.col("whole")).alias(FOUND)))
    return df.join(found, df[text] == found[key], "left").drop(key)


def score_sentiment(df: DataFrame, text: str, out: str, lexicon: Lexicon,
                    rules_on: bool = True) -> DataFrame:
    """Add ``out DOUBLE``: the sentiment of column ``text`` in [-1, 1].

    With ``rules_on=False`` the score is the normalised plain sum of the
    token valences.  NULL text gives NULL; text without tokens gives 0.
    With a compiled dictionary, scoring is a projection and works unchanged
    on streaming DataFrames; a table-backed one joins, so streams score in
    ``foreachBatch``.
    """
    if lexicon.entries is None:
        df = _found_entries(df, text, lexicon.table)
    for name, expression in sentiment_stages(text, out, lexicon, rules_on):
        df = df.withColumn(name, expression)
    # A filter on the score stays above this one-row generator.  Pushed below
    # it, the filter would repeat every stage inside the next one.
    kept = [c for c in df.columns if c not in (out, *_STAGE_COLUMNS)]
    return df.select(*[F.col(f"`{c}`") for c in kept], F.explode(F.array(F.col(out))).alias(out))


def dictionary_tokens(df: DataFrame, text: str, out: str, lexicon: Lexicon) -> DataFrame:
    """Add ``out ARRAY<STRUCT<token, entry>>``: the scorer's tokens of column
    ``text`` in lower case, with the dictionary entry of each, NULL for a token
    that is in no dictionary."""
    columns = df.columns
    if lexicon.entries is None:
        df = _found_entries(df, text, lexicon.table)
    for name, expression in _token_stages(text, lexicon):
        df = df.withColumn(name, expression)
    tokens = F.zip_with("_vx_tok", "_vx_ent", lambda t, e: F.struct(F.lower(t).alias("token"), e.alias("entry")))
    return df.select(*[F.col(f"`{c}`") for c in columns], tokens.alias(out))
