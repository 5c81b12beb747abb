"""The built-in rules for the fraud report. Callers may supply custom rules."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from fraudmart.rules.city_hop import HOP_LIMIT, build_card_journeys, hops
from fraudmart.rules.evidence import Evidence, join_hits_to_holders, get_run_columns
from fraudmart.rules.probing import PROBING_SPAN, successful_probes
from fraudmart.rules.validity import (
    ACCOUNT_CHECK,
    PASSPORT_CHECK,
    invalid_document_hits,
)
from fraudmart.session import run_concurrently
from fraudmart.warehouse import ALERT


@dataclass(frozen=True)
class Rule:
    """A fraud rule. ``find`` returns the distinct (trans_id, event_dt, passport, fio, phone) rows that violate it.

    ``reach`` is an optional time bound that lets a run skip unchanged operations. It guarantees that each hit
    depends only on one card's operations in a window no longer than this, regardless of earlier or later ones.

    Rules may share a ``find`` function, which then runs once. Each rule takes the rows where its ``flag`` column is true.
    """

    rule_id: int
    event_type: str
    find: Callable[[Evidence], DataFrame]
    reach: timedelta | None = None
    flag: str | None = None


def _find_city_hop_hits(evidence: Evidence) -> DataFrame:
    journeys = build_card_journeys(
        evidence.operations, evidence.terminals, evidence.hot_cards
    )
    return join_hits_to_holders(hops(journeys), evidence.holders, evidence.hot_cards)


def _find_amount_probing_hits(evidence: Evidence) -> DataFrame:
    probes = successful_probes(evidence.operations, evidence.hot_cards)
    return join_hits_to_holders(probes, evidence.holders, evidence.hot_cards)


BAD_PASSPORT = Rule(
    1, "bad_passport", invalid_document_hits, reach=timedelta(0), flag=PASSPORT_CHECK
)
EXPIRED_ACCOUNT = Rule(
    2, "expired_account", invalid_document_hits, reach=timedelta(0), flag=ACCOUNT_CHECK
)
CITY_HOP = Rule(3, "city_hop", _find_city_hop_hits, reach=HOP_LIMIT)
AMOUNT_PROBING = Rule(
    4, "amount_probing", _find_amount_probing_hits, reach=PROBING_SPAN
)
BUILT_IN_RULES = (BAD_PASSPORT, EXPIRED_ACCOUNT, CITY_HOP, AMOUNT_PROBING)


def find_alerts(
    evidence: Evidence, rules: Sequence[Rule] = BUILT_IN_RULES
) -> DataFrame:
    """Return all hits, labelled by rule. An operation that violates several rules is reported for each of them."""
    columns = [*ALERT.names, *get_run_columns(evidence.operations)]

    def find_labelled_hits(finder: Callable[[Evidence], DataFrame]) -> DataFrame:
        labels = array(*(_label(rule) for rule in rules if rule.find == finder))
        return (
            finder(evidence)
            .select("*", inline(labels))
            .filter("rule_id IS NOT NULL")
            .select(*columns)
        )

    finders = dict.fromkeys(rule.find for rule in rules)
    hit_dfs = run_concurrently(
        evidence.operations.sparkSession,
        *(partial(find_labelled_hits, finder) for finder in finders)
    )
    return reduce(DataFrame.unionByName, hit_dfs)


def _label(rule: Rule) -> Column:
    label = struct(
        lit(rule.rule_id).alias("rule_id"), lit(rule.event_type).alias("event_type")
    )
    return when(col(rule.flag), label) if rule.flag else label
