"""Drug-likeness rules, defined as expressions over the standard column names."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide

from assaymill.functions.numeric import (
    sum_columns,
    any_of,
    cut,
    finite_or_null,
    indicator,
)


@dataclass(frozen=True)
class Classification:
    """Ordered, labelled bins for one measure. A value on a bin edge falls in the lower bin."""

    name: str
    measure: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    @property
    def column(self) -> str:
        """The name of the class label column."""
        return f"{self.name}_class"

    def classify(self) -> Column:
        """Return the class label for each row."""
        return cut(col(self.measure), self.edges, self.labels)


# Lipinski's Rule of Five: the inclusive upper limit for each measure.
RULE_OF_FIVE_LIMITS = {"mw": 500, "logp": 5, "hba": 10, "hbd": 5}
# Compounds with a pIC50 above this threshold are highly potent.
HIGH_POTENCY = 8.0
# Binding energy in kcal/mol per unit of pIC50 at room temperature.
KCAL_PER_LOG_UNIT = 1.37
# Bin edges and labels for the solubility and potency classes.
SOLUBILITY = Classification(
    "solubility",
    "logs",
    (-6.0, -4.0, -2.0),
    ("Insoluble", "Poorly Soluble", "Moderately Soluble", "Soluble"),
)
POTENCY = Classification(
    "potency", "pic50", (7.0, HIGH_POTENCY), ("Low", "Moderate", "High")
)
CLASSIFICATIONS = (SOLUBILITY, POTENCY)
# The data_quality value for records that passed cleaning.
VALIDATED = "validated"


def rule_of_five_violations() -> dict[str, Column]:
    """Map each Rule of Five measure to a violation flag, which is null if the measure is null."""
    return {
        measure: col(measure) > limit for measure, limit in RULE_OF_FIVE_LIMITS.items()
    }


def lipinski_violations() -> Column:
    """Count the Rule of Five violations in each row, ignoring null measures."""
    return sum_columns(
        indicator(is_violated) for is_violated in rule_of_five_violations().values()
    )


def is_compliant() -> Column:
    """Return whether a row has no Rule of Five violations. The result is never null."""
    return ~coalesce(any_of(rule_of_five_violations().values()), lit(False))


def is_highly_potent() -> Column:
    """Return whether pIC50 exceeds ``HIGH_POTENCY``, or null if pIC50 is null."""
    return col("pic50") > HIGH_POTENCY


def is_candidate() -> Column:
    """Return whether a row is both Rule of Five compliant and highly potent."""
    return is_highly_potent() & is_compliant()


def is_validated() -> Column:
    """Return whether ``data_quality`` exactly matches ``VALIDATED``."""
    return col("data_quality") == VALIDATED


def ligand_efficiency() -> Column:
    """Return the binding energy per kilodalton, or null if the result is not finite."""
    return finite_or_null(
        try_divide(col("pic50") * KCAL_PER_LOG_UNIT, col("mw")) * 1000
    )


def derived_fields() -> dict[str, Column]:
    """Return expressions for the stored columns derived from each row's own measures."""
    return {
        "lipinski_violations": lipinski_violations(),
        "lipinski_compliant": is_compliant().cast("int"),
        "ligand_efficiency": ligand_efficiency(),
        **{
            classification.column: classification.classify()
            for classification in CLASSIFICATIONS
        },
    }
