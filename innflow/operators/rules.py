"""Data quality rules and the configuration that binds them to columns."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import is_true, named
from innflow.functions.emails import QUALITY_EMAIL_PATTERN
from innflow.functions.text import is_full_match
from innflow.functions.times import parse_date_text
from innflow.operators.sizing import collect_config


class RuleConfigError(ValueError):
    """Raised for invalid rule configuration, such as an unknown name or a missing parameter."""


@dataclass(frozen=True)
class Rule:
    """A named validation predicate. ``test`` receives the column, then the parameter, if any.

    A rule with no ``test`` is a uniqueness constraint, which is evaluated over the whole table.
    """

    name: str
    test: Callable[..., Column] | None
    takes_param: bool = False
    broken_by_null: bool = False


@dataclass(frozen=True)
class Check:
    """A rule applied to a column."""

    column: str
    rule: Rule
    param: int | None = None

    @property
    def is_uniqueness(self) -> bool:
        return self.rule.test is None

    @property
    def tag(self) -> str:
        """The label that identifies this check on quarantined rows."""
        return f"{self.rule.name}({self.column});"

    def passes(self) -> Column:
        """Return whether the value passes a row-level rule. Null values never pass."""
        value = named(self.column)
        params = [self.param] if self.rule.takes_param else []
        return value.isNotNull() & is_true(self.rule.test(value, *params))

    def is_broken(self) -> Column:
        """Return whether a row-level rule quarantines the row. Most rules ignore null values."""
        if self.rule.broken_by_null:
            return ~self.passes()
        return named(self.column).isNotNull() & ~self.passes()


@dataclass(frozen=True)
class Suite:
    """The data quality checks for a single table in a database."""

    db_name: str
    table_name: str
    checks: Sequence[Check]

    def row_checks(self) -> list[Check]:
        """Return the checks that can be evaluated on each row independently."""
        return [check for check in self.checks if not check.is_uniqueness]

    def uniqueness_checks(self) -> list[Check]:
        return [check for check in self.checks if check.is_uniqueness]

    def require_columns(self, df: DataFrame) -> None:
        missing = sorted({check.column for check in self.checks} - set(df.columns))
        if missing:
            raise RuleConfigError(
                f"unknown column {', '.join(missing)} in {self.db_name}.{self.table_name}"
            )


# Regex for each format rule. It must match the entire, untrimmed value.
FORMAT_PATTERNS = {
    "valid_hash_sha256": "[0-9a-f]{64}",
    "valid_hash_sha1": "[0-9a-f]{40}",
    "valid_hash_sha1_digits_appended": "[A-Fa-f0-9]{40}_[0-9]{5,6}",
    "valid_email": QUALITY_EMAIL_PATTERN,
    "valid_numbers_only": "[0-9]+",
    "valid_text_only": "[A-Za-z]*",
}


def _build_format_rule(name: str, pattern: str) -> Rule:
    return Rule(name, lambda value: is_full_match(value.cast("string"), pattern))


_BUILT_IN_RULE_DEFINITIONS = (
    *(_build_format_rule(name, pattern) for name, pattern in FORMAT_PATTERNS.items()),
    Rule("valid_is_not_null", lambda value: value.isNotNull(), broken_by_null=True),
    Rule(
        "valid_length",
        lambda value, n: F.length(value.cast("string")) > n,
        takes_param=True,
    ),
    Rule(
        "valid_date_format",
        lambda value: parse_date_text(value.cast("string")).isNotNull(),
    ),
    Rule("distinct_values", None),
)

BUILT_IN_RULES: Mapping[str, Rule] = MappingProxyType(
    {rule.name: rule for rule in _BUILT_IN_RULE_DEFINITIONS}
)


def add_custom_rule(
    name: str,
    predicate: Callable[[Column], Column],
    rules: Mapping[str, Rule] = BUILT_IN_RULES,
) -> Mapping[str, Rule]:
    """Return a copy of ``rules`` with a custom rule that a configuration can reference by name."""
    if name in rules:
        raise RuleConfigError(f"a rule named {name} already exists")
    return MappingProxyType({**rules, name: Rule(name, predicate)})


def build_suites(
    config: DataFrame, rules: Mapping[str, Rule] = BUILT_IN_RULES
) -> list[Suite]:
    """Build one suite per database and table from the distinct rows of a rule configuration."""
    columns = ["db_name", "table_name", "column_name", "rule_name", "rule_param"]
    checks_by_table = defaultdict(dict)
    for db_name, table_name, column, rule_name, param in collect_config(
        config.select(*columns).distinct(), "configured rules"
    ):
        qualified_column = f"{db_name}.{table_name}.{column}"
        rule = rules.get(rule_name)
        if rule is None:
            raise RuleConfigError(f"unknown rule {rule_name} on {qualified_column}")
        if rule.takes_param and param is None:
            raise RuleConfigError(
                f"{rule_name} on {qualified_column} needs a rule_param"
            )
        check = Check(column, rule, param if rule.takes_param else None)
        if (
            checks_by_table[db_name, table_name].setdefault((column, rule_name), check)
            != check
        ):
            raise RuleConfigError(
                f"{rule_name} on {qualified_column} has two different values of rule_param"
            )
    return [
        Suite(*table, tuple(checks[key] for key in sorted(checks)))
        for table, checks in sorted(checks_by_table.items())
    ]


def get_suite(
    config: DataFrame,
    db_name: str,
    table_name: str,
    rules: Mapping[str, Rule] = BUILT_IN_RULES,
) -> Suite:
    """Return the suite for a table, or an empty suite if the table is not configured."""
    table_config = config.filter(
        (F.col("db_name") == db_name) & (F.col("table_name") == table_name)
    )
    return next(iter(build_suites(table_config, rules)), Suite(db_name, table_name, ()))
