"""Threshold rules on window means. Rules are evaluated in order, and the first match wins.

Each rule generates SQL expressions, and a list of rules compiles to a single ``CASE`` expression.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, nullif, regexp_replace

from wardlight.functions.text import render_template, format_one_decimal, quote_literal
from wardlight.settings import DEFAULT_LIMITS, Limits, AlertStyle

# Templates for the parenthesized part of each finding's label, as (detailed, brief).
_LABEL_DETAILS = {
    "Tachycardia": ("HR={avg_hr} bpm", "HR={avg_hr}"),
    "Bradycardia": ("HR={avg_hr} bpm", "HR={avg_hr}"),
    "Hyperglycemia": ("Glucose={avg_glucose} mg/dL", "Glucose={avg_glucose}"),
    "Hypoglycemia": ("Glucose={avg_glucose} mg/dL", "Glucose={avg_glucose}"),
    "Hypertensive Crisis": (
        "BP={avg_bp_systolic}/{avg_bp_diastolic} mmHg",
        "BP={avg_bp_systolic}",
    ),
    "Hypoxia": ("SpO2={avg_spo2}%", "SpO2={avg_spo2}%"),
}


def measure_expr(measure: str, style: AlertStyle = AlertStyle.DETAILED) -> str:
    """Return SQL for a summary column with NaN replaced by null. The brief style defaults both to zero."""
    value_sql = f"nanvl({measure}, NULL)"
    return f"coalesce({value_sql}, 0D)" if style == AlertStyle.BRIEF else value_sql


def render_measure_template(template: str, style: AlertStyle) -> str:
    """Return SQL that fills each ``{measure}`` in ``template`` with that summary column, to one decimal place."""
    return render_template(
        template, lambda measure: format_one_decimal(measure_expr(measure, style))
    )


@dataclass(frozen=True)
class Rule:
    """A strict upper or lower limit on one summary column.

    With ``ignores_zero``, a value of exactly zero means that the sensor is off and never triggers the rule.
    """

    name: str
    measure: str
    limit: float
    is_upper: bool
    ignores_zero: bool = False

    def value(self, style: AlertStyle = AlertStyle.DETAILED) -> str:
        """Return SQL for the value compared with the limit; it evaluates to null if missing or ignored."""
        value_sql = measure_expr(self.measure, style)
        return (
            f"if({value_sql} = 0, NULL, {value_sql})"
            if self.ignores_zero
            else value_sql
        )

    def is_broken(self, style: AlertStyle = AlertStyle.DETAILED) -> str:
        """Return a SQL predicate that is true if the value breaches the limit, and null if the value is null."""
        return f"{self.value(style)} {'>' if self.is_upper else '<'} double('{self.limit}')"

    def label(self, style: AlertStyle = AlertStyle.DETAILED) -> str:
        """Return SQL for the finding's label, such as ``Tachycardia (HR=131.5 bpm)``."""
        default_template = "{" + self.measure + "}"
        detailed, brief = _LABEL_DETAILS.get(
            self.name, (default_template, default_template)
        )
        details_sql = render_measure_template(
            brief if style == AlertStyle.BRIEF else detailed, style
        )
        return f"concat({quote_literal(self.name)}, ' (', {details_sql}, ')')"


def build_monitor_rules(limits: Limits = DEFAULT_LIMITS) -> tuple[Rule, ...]:
    """Build the monitor's rules in priority order. None of them checks diastolic pressure."""
    return (
        Rule("Tachycardia", "avg_hr", limits.heart_rate_max, is_upper=True),
        Rule("Bradycardia", "avg_hr", limits.heart_rate_min, is_upper=False),
        Rule("Hyperglycemia", "avg_glucose", limits.glucose_max, is_upper=True),
        Rule("Hypoglycemia", "avg_glucose", limits.glucose_min, is_upper=False),
        Rule(
            "Hypertensive Crisis",
            "avg_bp_systolic",
            limits.bp_systolic_max,
            is_upper=True,
        ),
        Rule("Hypoxia", "avg_spo2", limits.spo2_min, is_upper=False, ignores_zero=True),
    )


def build_diastolic_rule(limits: Limits = DEFAULT_LIMITS) -> Rule:
    """Build a rule for the diastolic limit, for use in audits and custom rule lists."""
    return Rule(
        "High Diastolic", "avg_bp_diastolic", limits.bp_diastolic_max, is_upper=True
    )


RULES = build_monitor_rules()


def first_breach_outcome(
    outcome: Callable[[Rule], str | int],
    rules: Sequence[Rule] = RULES,
    style: AlertStyle = AlertStyle.DETAILED,
) -> Column:
    """Evaluate the SQL expression ``outcome(rule)`` for the first rule a window breaches; null if there is none."""
    branches = " ".join(
        f"WHEN {rule.is_broken(style)} THEN {outcome(rule)}" for rule in rules
    )
    return expr(f"CASE {branches} END")


def rule_name(
    rules: Sequence[Rule] = RULES, style: AlertStyle = AlertStyle.DETAILED
) -> Column:
    """Return the name of the first breached rule, or null."""
    return first_breach_outcome(lambda rule: quote_literal(rule.name), rules, style)


def rule_name_or_none(rules: Sequence[Rule] = RULES) -> Column:
    """Return the name of the first breached rule, or ``none``, for reports that also count unflagged windows."""
    return coalesce(rule_name(rules), lit("none"))


def rule_label(
    rules: Sequence[Rule] = RULES, style: AlertStyle = AlertStyle.DETAILED
) -> Column:
    """Return the label of the first breached rule, or null."""
    return first_breach_outcome(lambda rule: rule.label(style), rules, style)


def extract_rule_name(label: Column | str) -> Column:
    """Extract the rule name by stripping a label's parenthesized suffix. Return null for an empty label."""
    return nullif(regexp_replace(label, r" \([^()]*\)$", ""), lit(""))


def breaches_any_rule(
    rules: Sequence[Rule] = RULES, style: AlertStyle = AlertStyle.DETAILED
) -> Column:
    """Return whether any rule is breached; never null."""
    return expr(f"({' OR '.join(rule.is_broken(style) for rule in rules)}) IS TRUE")


def evaluate_rules(
    summary: DataFrame,
    rules: Sequence[Rule] = RULES,
    style: AlertStyle = AlertStyle.DETAILED,
) -> DataFrame:
    """Return the windows that breach a rule, with its ``rule_name`` and its label as ``rule_anomaly``.

    ``from_default`` marks findings that exist only because the brief style defaults a missing mean to zero.
    """
    return summary.filter(breaches_any_rule(rules, style)).withColumns(
        {
            "rule_name": rule_name(rules, style),
            "rule_anomaly": rule_label(rules, style),
            "from_default": first_breach_outcome(
                lambda rule: f"{measure_expr(rule.measure)} IS NULL", rules, style
            ),
        }
    )
