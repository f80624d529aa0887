"""P-value and normal quantile expressions, intended for the small results of statistical tests.

The special functions come from Apache Commons Math, which is bundled with Spark.
"""

SIGNIFICANCE_LEVEL = 0.05

# Smaller p-values are reported as 0.
_MIN_P_VALUE = 1e-12

# With at least this many degrees of freedom, Student's t is normal to working precision.
_NORMAL_APPROX_MIN_DOF = 1e8


def _special(class_name: str, method: str, *args: str) -> str:
    double_args = ", ".join(f"double({arg})" for arg in args)
    java_class = f"org.apache.commons.math3.special.{class_name}"
    return f"double(try_reflect('{java_class}', '{method}', {double_args}))"


def reported_p_value(p_value: str) -> str:
    """Round p-values below ``_MIN_P_VALUE`` down to 0 for reporting."""
    return f"IF({p_value} < {_MIN_P_VALUE}, 0D, {p_value})"


def normal_quantile(probability: str) -> str:
    """Compute the standard normal quantile (inverse CDF) at ``probability``."""
    return f"sqrt(2) * {_special('Erf', 'erfInv', f'2 * ({probability}) - 1')}"


def normal_two_sided_p_value(z_score: str) -> str:
    """Compute the two-sided p-value of a z-score."""
    return reported_p_value(_special("Erf", "erfc", f"abs({z_score}) / sqrt(2)"))


def normal_one_sided_p_value(z_score: str) -> str:
    """Compute the one-sided (upper-tail) p-value of a z-score."""
    return reported_p_value(f"{_special('Erf', 'erfc', f'({z_score}) / sqrt(2)')} / 2")


def student_t_p_value(t_statistic: str, dof: str) -> str:
    """Compute the two-sided p-value of a t statistic with ``dof`` degrees of freedom."""
    beta_arg = f"try_divide({dof}, {dof} + pow({t_statistic}, 2))"
    exact_p = reported_p_value(
        _special("Beta", "regularizedBeta", beta_arg, f"({dof}) / 2", "0.5")
    )
    return f"IF({dof} < {_NORMAL_APPROX_MIN_DOF}, {exact_p}, {normal_two_sided_p_value(t_statistic)})"


def jarque_bera(value: str) -> str:
    """Aggregate ``value`` into the Jarque-Bera normality statistic; null for zero variance."""
    statistic = f"count({value}) / 6 * (pow(skewness({value}), 2) + pow(kurtosis({value}), 2) / 4)"
    return f"IF(min({value}) < max({value}), {statistic}, NULL)"


def normality_p(statistic: str) -> str:
    """Compute the p-value of a :func:`jarque_bera` statistic."""
    return reported_p_value(f"exp(-({statistic}) / 2)")
