"""How strongly two halves of a set differ in one property: the likelihood-ratio score of a two-by-two table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contrast_score(a: Column, b: Column, c: Column, d: Column) -> Column:
    """2 * sum of O * ln(O / E) over the counts (a, b) of one half and (c, d) of the other, to six decimals.

    ``E`` is the count expected if both halves were alike; an empty cell adds nothing.
    """
    everything = (a + b + c + d).cast("double")
    terms = [F.when(cell > 0, cell * F.log(cell / (row.cast("double") * column / everything))).otherwise(0.0)
             for cell, row, column in ((a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d))]
    return F.round(2 * sum(terms[1:], terms[0]), 6)


def contrast_sql(a: str, b: str, c: str, d: str) -> str:
    """:func:`contrast_score` as standard SQL text."""
    def term(cell, row, column):
        expected = f"(CAST({row} AS DOUBLE) * ({column}) / ({a} + {b} + {c} + {d}))"
        return f"CASE WHEN {cell} > 0 THEN {cell} * ln({cell} / {expected}) ELSE 0 END"

    return (f"round(2 * ({term(a, f'({a} + {b})', f'{a} + {c}')} + {term(b, f'({a} + {b})', f'{b} + {d}')} + "
            f"{term(c, f'({c} + {d})', f'{a} + {c}')} + {term(d, f'({c} + {d})', f'{b} + {d}')}), 6)")
