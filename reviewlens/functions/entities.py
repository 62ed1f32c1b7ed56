"""HTML character references as one Spark SQL expression.

The expression is text, so that it can also be saved with a model and run wherever Spark runs.
No reference spans an ``&``: the text is split there, each piece decodes its own start, and the
pieces are joined again.  Names and the odd numbers come from Python's HTML5 tables.
"""

from __future__ import annotations

import html
import json
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers below this one may stand for another character or for none.
_FIRST_PLAIN = 0xA0


def _constant(value, spark_type: str) -> str:
    """``value`` as a SQL constant of a nested type."""
    text = json.dumps(value).replace("'", "\\u0027")
    return f"from_json(r'{text}', '{spark_type}')"


def _number(piece: str) -> str:
    """The character for a piece that starts with ``#`` and a number."""
    low = _constant([html.unescape(f"&#{n};") for n in range(_FIRST_PLAIN)], "array<string>")
    hexadecimal = f"regexp_extract({piece}, '^#[xX]0*([0-9a-fA-F]*)', 1)"
    decimal = f"regexp_extract({piece}, '^#0*([0-9]*)', 1)"
    # Longer numbers are beyond the last character and would not fit an int.
    code = (f"CASE WHEN length({hexadecimal}) > 6 OR length({decimal}) > 7 THEN {0x110000} "
            f"WHEN {piece} RLIKE '^#[xX]' THEN CAST(conv(concat('0', {hexadecimal}), 16, 10) AS INT) "
            f"ELSE CAST(concat('0', {decimal}) AS INT) END")
    return f"""transform(array({code}), n -> CASE
        WHEN n < {_FIRST_PLAIN} THEN {low}[n]
        WHEN n BETWEEN {0xD800} AND {0xDFFF} OR n > {0x10FFFF} THEN '\\uFFFD'
        WHEN n BETWEEN {0xFDD0} AND {0xFDEF} OR n & {0xFFFE} = {0xFFFE} THEN ''
        ELSE decode(unhex(lpad(hex(n), 8, '0')), 'UTF-32') END)[0]"""


@cache
def _piece() -> str:
    """Decodes ``p``, the text from behind an ``&`` to the next one."""
    # Old names also count without a semicolon, then the longest one that fits.  They are the
    # common ones, and a map is searched from its start.
    old = sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
    names = {f"{name};": html5[name] for name in old} | {k: v for k, v in html5.items() if k.endswith(";")}
    table = _constant(names, "map<string,string>")
    name = "regexp_extract(p, '^[a-zA-Z0-9]+;', 0)"
    start = f"regexp_extract(p, '^(?:{'|'.join(old)})', 0)"
    return f"""CASE
        WHEN p RLIKE '^#([0-9]|[xX][0-9a-fA-F])'
        THEN concat({_number('p')}, regexp_replace(p, '^#([0-9]+|[xX][0-9a-fA-F]+);?', ''))
        ELSE coalesce(
            concat(try_element_at({table}, {name}), substring(p, length({name}) + 1)),
            concat(try_element_at({table}, concat({start}, ';')), substring(p, length({start}) + 1)),
            concat('&', p)) END"""


def decode_entities_sql(text: str) -> str:
    """:func:`decode_entities` of the SQL expression ``text``, as SQL."""
    return (f"CASE WHEN contains({text}, '&') THEN array_join(transform(split({text}, '&'), "
            f"(p, i) -> CASE WHEN i = 0 THEN p ELSE {_piece()} END), '') ELSE {text} END")


def decode_entities(column: str) -> Column:
    """Decode named and numeric HTML character references of a column in one left-to-right pass.

    The output is not decoded again (``&amp;lt;`` gives ``&lt;``); null stays null.
    """
    return F.expr(decode_entities_sql(column))
