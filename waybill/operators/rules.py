"""Rule tables for stalled parcels, compiled into single CASE expressions.

Rules are data: an ordered list of (group, condition, age threshold,
outcome at or over the threshold, outcome below it). Within a group the first
match wins; later groups override earlier ones, so the groups are folded in
reverse into one ``CASE`` that Spark evaluates inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.keys import _col, base_key

# Last-operation names (lower-cased, trimmed) as exported.
OP_PROBLEM = "bipe de pacote problemático"
OP_OUT_FOR_DELIVERY = "saída para entrega"
OP_DISPATCH = "expedição"

# Problem names that share a rule.
ADDRESS_OR_ACCESS = ["Endereço incorreto", "Endereço incompleto", "Acesso restrito", "Área de risco"]
REFUSED_OR_MOVED = ["Recusado", "Mudou-se"]
OVERSIZE_OR_PACKAGING = ["Fora do padrão", "Embalagem não conforme"]


@dataclass(frozen=True)
class Rule:
    group: int
    problems: tuple | None  # problem names; None matches any
    min_age: int | None     # threshold; None means the rule ignores age
    at_or_over: str         # outcome at or over the threshold (or always)
    below: str | None = None  # outcome below it; None keeps the status so far
    scope: str = "problem"  # problem | out_for_delivery_franchise | out_for_delivery_own | depot


# Group 1: problem scans. Group 2: out for delivery. Group 3: any scan at a depot.
STATUS_RULES: list[Rule] = [
    Rule(1, ("Extravio interno",), None, "lost"),
    Rule(1, ("Expedido e não chegou",), 3, "loss_alert", "loss_risk"),
    Rule(1, ("Retido",), 3, "on_floor_overdue", "on_floor"),
    Rule(1, tuple(ADDRESS_OR_ACCESS), 8, "request_return", "awaiting_return"),
    Rule(1, ("Ausente em várias tentativas",), None, "verify_three_attempts"),
    Rule(1, ("Destinatário ausente",), 2, "return_to_base", "return_pending"),
    Rule(1, tuple(REFUSED_OR_MOVED), 2, "return_to_base", "return_pending"),
    Rule(1, tuple(OVERSIZE_OR_PACKAGING), None, "immediate_return"),
    Rule(1, ("Mercadoria incompleta",), 2, "reverse_flow", None),
    Rule(1, ("Retenção por anomalia",), 3, "send_to_quality", "under_analysis"),
    Rule(1, ("Devolução",), None, "send_to_hub"),
    Rule(2, None, 2, "late_franchise", "en_route_franchise", "out_for_delivery_franchise"),
    Rule(2, None, 2, "late_own_base", "en_route_own_base", "out_for_delivery_own"),
    Rule(3, ("Mercadoria incompleta",), None, "reverse_flow", scope="depot"),
    Rule(3, ("Destinatário ausente",), None, "verify_three_attempts", scope="depot"),
    Rule(3, None, None, "wrong_dispatch", scope="depot"),
]


def is_depot(c) -> Column:
    """Depots are named ``CD ...``."""
    return F.coalesce(_col(c).startswith("CD "), F.lit(False))


def _scope(rule: Rule, op: Column, latest_base: Column, unit: Column) -> Column:
    franchise = F.coalesce(base_key(latest_base).startswith("F "), F.lit(False))
    if rule.scope == "problem":
        return op == OP_PROBLEM
    if rule.scope == "out_for_delivery_franchise":
        return (op == OP_OUT_FOR_DELIVERY) & franchise
    if rule.scope == "out_for_delivery_own":
        return (op == OP_OUT_FOR_DELIVERY) & ~franchise
    if rule.scope == "depot":
        return is_depot(latest_base) & is_depot(unit)
    raise ValueError(rule.scope)


def status_expression(last_operation, problem, age, latest_base, unit,
                      rules: list[Rule] | None = None) -> Column:
    """One CASE for the whole rule table; default is the upper-cased last
    operation."""
    rules = rules or STATUS_RULES
    op = F.lower(F.trim(_col(last_operation)))
    problem, age = _col(problem), _col(age)
    latest_base, unit = _col(latest_base), _col(unit)
    status = F.upper(F.trim(_col(last_operation)))
    for group in sorted({r.group for r in rules}):
        case = None
        for r in [r for r in rules if r.group == group]:
            cond = _scope(r, op, latest_base, unit)
            if r.problems is not None:
                cond = cond & F.coalesce(problem.isin(*r.problems), F.lit(False))
            if r.min_age is None:
                value = F.lit(r.at_or_over)
            else:
                below = F.lit(r.below) if r.below is not None else status
                value = F.when(age >= r.min_age, F.lit(r.at_or_over)).otherwise(below)
            case = F.when(cond, value) if case is None else case.when(cond, value)
        status = case.otherwise(status)
    return status


def transit_expression(last_operation, latest_base, next_stop, age, hubs=(), destinations=(),
                       reverse_days: int = 3, hub_days: int = 5, default_days: int = 3) -> Column:
    """Transit label of dispatched parcels; other scans get ``''``.

    A reverse lane (both ends depots) is overdue at ``reverse_days``; a lane
    from a listed hub or to a listed destination at ``hub_days``; others at
    ``default_days``."""
    dispatched = F.coalesce(F.lower(F.trim(_col(last_operation))) == OP_DISPATCH, F.lit(False))
    age = _col(age)
    reverse = is_depot(latest_base) & is_depot(next_stop)
    hub = F.lit(False)
    if hubs:
        hub = hub | F.coalesce(_col(latest_base).isin(*hubs), F.lit(False))
    if destinations:
        hub = hub | F.coalesce(_col(next_stop).isin(*destinations), F.lit(False))
    limit = F.when(hub, F.lit(hub_days)).otherwise(F.lit(default_days))
    return (F.when(~dispatched, F.lit(""))
            .when(reverse, F.when(age >= reverse_days, "reverse_overdue")
                  .otherwise("reverse_in_transit"))
            .when(age >= limit, "missing_arrival_scan").otherwise("in_transit"))


def fine_expression(age) -> Column:
    """Fine tier from age: 2-6 gives the age; 7-9 gives 7; 10-13 gives 10;
    14-29 gives 14; 30 or more gives 30; else 0."""
    a = _col(age)
    return (F.when(a >= 30, 30).when(a >= 14, 14).when(a >= 10, 10).when(a >= 7, 7)
            .when(a >= 2, a).otherwise(0)).cast("int")


# Return request states as exported (Chinese) and their codes.
RETURN_STATES = {"待审核": "pending", "驳回": "refused", "已审核": "approved"}


def return_state_code(state) -> Column:
    s = F.trim(_col(state))
    expr = None
    for raw, code in RETURN_STATES.items():
        expr = F.when(s == raw, code) if expr is None else expr.when(s == raw, code)
    return expr


def return_override_expression(status, return_state, last_operation) -> Column:
    """Any return state replaces the status; an approved return of a parcel
    that is out for delivery gets its own label."""
    rs = _col(return_state)
    out = F.lower(F.trim(_col(last_operation))) == OP_OUT_FOR_DELIVERY
    return (F.when((rs == "approved") & out, "return_approved_en_route")
            .when(rs.isNotNull() & (rs != "not_requested"), F.concat(F.lit("return_"), rs))
            .otherwise(_col(status)))
