"""Entity attribution: which tracked candidate a text mentions most.

An alias matches anywhere, also inside longer words, ignoring ASCII case
only: the text is lowered with an A-Z to a-z translation that keeps every
other character and the length, so counts and offsets are in code points.
Occurrences of an alias are counted without overlap.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.bounded import collect_bounded
from voxtally.functions.sentiment import BUCKET_KEYS, sql_string
from voxtally.functions.text import ascii_lower

MAX_ENTITIES = 200_000
# Up to this many candidates a text is searched for each alias; for larger
# sets its substrings are looked up among the aliases, so the work per text
# does not grow with the number of candidates.
FEW_ENTITIES = 64


@dataclass(frozen=True)
class Entity:
    name: str
    order: int
    aliases: tuple[str, ...]


@dataclass(frozen=True)
class EntitySet:
    """The tracked candidates, in tie-break order."""

    entities: tuple[Entity, ...]

    @property
    def names(self) -> list[str]:
        return [e.name for e in self.entities]

    @classmethod
    def from_table(cls, aliases: DataFrame, max_rows: int = MAX_ENTITIES) -> "EntitySet":
        """Read ``politician, entity_order, aliases`` rows (capped)."""
        rows = collect_bounded(aliases.select("politician", "entity_order", "aliases"),
                               max_rows, "entity_aliases")
        ents = [Entity(r["politician"], int(r["entity_order"]),
                       tuple(a.lower() for a in (r["aliases"] or []) if a))
                for r in rows]
        ents.sort(key=lambda e: (e.order, e.name))
        return cls(tuple(ents))


def _count_literal(lowered: Column, alias: str) -> Column:
    """Non-overlapping occurrences of a lower-case literal."""
    removed = F.replace(lowered, F.lit(alias), F.lit(""))
    return ((F.length(lowered) - F.length(removed)) / F.lit(len(alias))).cast("int")


def _per_entity(lowered: Column, entities: EntitySet) -> list[tuple[Entity, Column, Column]]:
    """``(entity, mentions, first_offset)`` per entity with aliases.

    Plain expressions only (no lambda), so whole-stage code generation
    evaluates the lowered text once per row and shares it between aliases.
    """
    out = []
    for ent in entities.entities:
        if not ent.aliases:
            continue
        count = _count_literal(lowered, ent.aliases[0])
        for alias in ent.aliases[1:]:
            count = count + _count_literal(lowered, alias)
        positions = [F.nullif(F.instr(lowered, a), F.lit(0)) for a in ent.aliases]
        first = (F.least(*positions) if len(positions) > 1 else positions[0]) - 1
        out.append((ent, F.coalesce(count, F.lit(0)), first))
    return out


_OWNERS = "array<struct<entity_order:int,politician:string>>"


@lru_cache(maxsize=8)
def _owner_lookup(entities: EntitySet) -> Callable[[Column], Column]:
    """A function from an alias to the candidates that it names, NULL when
    it names none.  Aliases are spread over small map literals by hash."""
    owners: dict[str, list[str]] = {}
    for ent in entities.entities:
        name = "CAST(NULL AS STRING)" if ent.name is None else sql_string(ent.name)
        for alias in ent.aliases:
            owners.setdefault(alias, []).append(
                f"named_struct('entity_order', {ent.order}, 'politician', {name})")
    n = max(1, len(owners) // BUCKET_KEYS)
    buckets: list[list[str]] = [[] for _ in range(n)]
    for alias, found in owners.items():
        buckets[zlib.crc32(alias.encode()) % n] += [sql_string(alias), f"array({', '.join(found)})"]
    maps = F.array(*[F.expr(f"CAST(map({', '.join(b)}) AS map<string,{_OWNERS}>)") for b in buckets])
    return lambda alias: F.try_element_at(
        F.get(maps, F.pmod(F.crc32(alias.cast("binary")), F.lit(n)).cast("int")), alias)


def _looked_up_mentions(lowered: Column, entities: EntitySet) -> Column:
    """``mention_array`` for large sets: every substring as long as some
    alias is looked up, and the places found are counted per candidate.  The
    candidates are in tie-break order."""
    owners_of = _owner_lookup(entities)
    lengths = sorted({len(a) for e in entities.entities for a in e.aliases})

    def places(lowered: Column, length: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.length(lowered) - length, F.lit(0)))
        pieces = F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.substring(lowered, i + 1, F.lit(length)).alias("alias")))
        return F.filter(pieces, lambda p: (F.length(p["alias"]) == length) & owners_of(p["alias"]).isNotNull())

    def count(found: Column, alias: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("first"), F.lit(0).alias("free"))
        return F.aggregate(F.filter(found, lambda p: p["alias"] == alias), start, lambda acc, p: F.when(
            p["at"] >= acc["free"],
            F.struct((acc["n"] + 1).alias("n"),
                     F.when(acc["first"] < 0, p["at"]).otherwise(acc["first"]).alias("first"),
                     (p["at"] + F.length(alias)).alias("free"))).otherwise(acc))

    def by_owner(found: Column) -> Column:
        aliases = F.array_distinct(F.transform(found, lambda p: p["alias"]))
        counted = F.transform(aliases, lambda a: F.struct(owners_of(a).alias("owners"), count(found, a).alias("c")))
        return F.flatten(F.transform(counted, lambda a: F.transform(a["owners"], lambda o: F.struct(
            o.alias("owner"), a["c"]["n"].alias("n"), a["c"]["first"].alias("first")))))

    def summed(parts: Column) -> Column:
        def mention(owner: Column) -> Column:
            own = F.filter(parts, lambda p: p["owner"] == owner)
            return F.struct(
                owner["politician"].alias("politician"), owner["entity_order"].alias("entity_order"),
                F.aggregate(own, F.lit(0), lambda n, p: n + p["n"]).alias("mentions"),
                F.array_min(F.transform(own, lambda p: p["first"])).alias("first_offset"))
        return F.transform(F.array_sort(F.array_distinct(F.transform(parts, lambda p: p["owner"]))), mention)

    # Each step is bound once by a one-element array, so that no lambda
    # evaluates the step before it again.
    once = F.array(F.coalesce(lowered, F.lit("")))
    once = F.transform(once, lambda t: F.flatten(F.array(*[places(t, n) for n in lengths])))
    once = F.transform(once, by_owner)
    return F.get(F.transform(once, summed), F.lit(0))


def _is_large(entities: EntitySet) -> bool:
    return len(entities.entities) > FEW_ENTITIES and any(e.aliases for e in entities.entities)


MENTION_TYPE = "array<struct<politician:string,entity_order:int,mentions:int,first_offset:int>>"


def mention_structs(text: Column, entities: EntitySet, lowered: bool = False) -> Column:
    """One ``STRUCT<politician, entity_order, mentions, first_offset>`` per
    mentioned entity; others are left out or have ``mentions`` 0.
    ``first_offset`` is the 0-based code-point offset of the earliest
    occurrence of any alias.  ``lowered`` tells that the text has been through
    ``ascii_lower`` already."""
    low = text if lowered else ascii_lower(text)
    if _is_large(entities):
        return _looked_up_mentions(low, entities)
    items = [F.struct(F.lit(e.name).alias("politician"), F.lit(e.order).alias("entity_order"),
                      count.alias("mentions"), first.alias("first_offset"))
             for e, count, first in _per_entity(low, entities)]
    return F.array(*items) if items else F.array().cast(MENTION_TYPE)


def mention_array(text: Column, entities: EntitySet, lowered: bool = False) -> Column:
    """The mentioned entities only (see ``mention_structs``); NULL or empty
    text gives an empty array.

    The filter's lambda keeps the search out of generated code, so a text that
    is lowered here is lowered anew for each alias.  Over many texts, lower them
    in a projection of their own and pass ``lowered``."""
    return F.filter(mention_structs(text, entities, lowered), lambda s: s["mentions"] > 0)


def dominant_entity_of(text: str, entities: EntitySet) -> Column:
    """``dominant_entity`` of the named column, built once per entity set
    and column name and then reused."""
    return _dominant_cached(text, entities)


@lru_cache(maxsize=64)
def _dominant_cached(text: str, entities: EntitySet) -> Column:
    return dominant_entity(F.col(text), entities)


def dominant_entity(text: Column, entities: EntitySet) -> Column:
    """The most-mentioned entity; ties go to the earliest first mention,
    then to the smaller entity order.  NULL when nothing is mentioned.

    An unmentioned entity ranks after every mentioned one, so the least
    ranking struct is the winner whenever any entity is mentioned.
    """
    if _is_large(entities):
        order = F.transform(_looked_up_mentions(ascii_lower(text), entities), lambda m: F.struct(
            (-m["mentions"]).alias("neg_mentions"), m["first_offset"], m["entity_order"], m["politician"]))
        return F.array_min(order)["politician"]
    parts = _per_entity(ascii_lower(text), entities)
    if not parts:
        return F.lit(None).cast("string")
    ranked = [F.struct((-count).alias("neg_mentions"), first.alias("first_offset"),
                       F.lit(e.order).alias("entity_order"), F.lit(e.name).alias("politician"))
              for e, count, first in parts]
    best = F.least(*ranked) if len(ranked) > 1 else ranked[0]
    return F.when(best["neg_mentions"] < 0, best["politician"])


def mention_counts(text: Column, entities: EntitySet) -> dict[str, Column]:
    """Mentions per entity name, as separate columns."""
    return {e.name: count for e, count, _ in _per_entity(ascii_lower(text), entities)}


def labels_agree(given: Column, detected: Column) -> Column:
    """True when both labels are non-NULL and equal ignoring ASCII case;
    false otherwise, NULL on either side included."""
    return F.coalesce(ascii_lower(given) == ascii_lower(detected), F.lit(False))
