"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END = "#end of value#"


# Put before the brace of strings that begin with one, which tells them from objects; a private-use character.
BRACE_MARK = "\ue0ff"


def json_array_elements(text: Column) -> Column:
    """``text`` read once, as strictly as in ``is_one_json_value``, for ``only_array`` to take the elements from.

    Elements are JSON texts. Use ``is_object`` and ``object_text`` on them: a string that looks like an object has a mark.
    """
    marked = F.replace(text, F.lit('"{'), F.lit(f'"{BRACE_MARK}{{'))
    return F.from_json(F.concat(F.lit("["), marked, F.lit(f',["{END}"]]')), "array<array<string>>", STRICT)


def only_array(parsed: Column) -> Column:
    """The elements from a column made by ``json_array_elements``."""
    return F.when((F.size(parsed) == 2) & (F.get(F.get(parsed, F.lit(1)), F.lit(0)) == END), F.get(parsed, F.lit(0)))


def is_object(element: Column) -> Column:
    return element.startswith("{")


def object_text(element: Column) -> Column:
    """The JSON text of an element that is an object, without marks."""
    return F.replace(element, F.lit(f'"{BRACE_MARK}{{'), F.lit('"{'))


def is_one_json_value(text: Column) -> Column:
    """True if ``text`` is one JSON value and nothing else; single quotes, NaN and text after the value are refused.

    The parser ignores what follows a complete value, so the text is read as the first of two array elements: only if
    it is exactly one value does the marker come second.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')), "array<string>", STRICT)
    return F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == END), F.lit(False))
