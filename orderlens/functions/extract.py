"""Column expressions that read order fields out of document text.

Each builder returns a Spark ``Column`` made only of built-in functions, so a
whole document's fields are computed in one projection, inside the JVM, with
no Python worker.  The operators in ``orderlens.operators.extraction`` apply
them to DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions import patterns as P
from orderlens.functions.text import strip
from orderlens.schemas import MENTIONS


def po_number(file_name: Column) -> Column:
    """Digits after the first ``PO_`` that is followed by a digit, else NULL."""
    return F.nullif(F.regexp_extract(file_name, P.PO_NUMBER_PATTERN, 1), F.lit(""))


def _item(quantity: Column, name: Column, code: Column) -> Column:
    return F.struct(
        quantity.alias("quantity"), name.alias("item_name"), code.alias("item_code")
    )


def primary_items(text: Column) -> Column:
    """Every standard item line of ``text``, in text order.

    The text is scanned once; the parts are then read from each short match.
    A quantity beyond the bigint range becomes NULL, and names are stripped.
    """

    def read(match: Column) -> Column:
        quantity, name, code = (F.regexp_extract(match, P.ITEM_PATTERN, k) for k in (1, 2, 3))
        return _item(quantity.try_cast("bigint"), strip(name), code)

    return F.transform(F.regexp_extract_all(text, F.lit(P.ITEM_PATTERN), 0), read)


def _fallback_item(sentence: Column) -> Column:
    quantity_text = F.regexp_extract(sentence, P.FALLBACK_QUANTITY_PATTERN, 1)
    quantity = quantity_text.try_cast("bigint")
    code = F.regexp_extract(sentence, P.FALLBACK_CODE_PATTERN, 1)
    # The name sits between "<quantity> units of " and the code marker on the
    # same sentence; the quantity is written back as a plain integer.
    name_pattern = F.concat(
        F.lit(r"\Q"),
        quantity.cast("string"),
        F.lit(r" units of \E([^\n]*?)\(Item Code: \Q"),
        code,
        F.lit(r"\E"),
    )
    name = strip(F.call_function("regexp_extract", sentence, name_pattern, F.lit(1)))
    return _item(quantity, name, code)


def fallback_items(text: Column) -> Column:
    """At most one item per sentence, for texts without a standard item line.

    Sentences end at newlines and at the white space after ``.``, ``!`` or
    ``?``.  A sentence yields an item when it has a positive quantity before
    ``units``, an exactly written code marker and a non-empty name between
    them.  Names may contain parentheses.
    """
    sentences = F.split(text, P.SENTENCE_SPLIT_PATTERN)
    candidates = F.transform(sentences, _fallback_item)
    return F.filter(
        candidates,
        lambda it: (it["quantity"] > 0)
        & (it["item_code"] != "")
        & (it["item_name"] != ""),
    )


def _cue_window(text: Column, start: Column, width: int) -> Column:
    low = F.greatest(start - F.lit(width), F.lit(0))
    return F.lower(F.substring(text, low + 1, start - low))


def _month_date(mention_text: Column) -> Column:
    """Read the first ``<Month> <d>[,] <yyyy>`` in a mention as a date.

    The month is a full English name in any case.  The optional comma can
    only follow the day, so it is dropped and one format reads both forms.
    Year 0 is rejected, as it is no calendar year in the proleptic calendar
    the dates come from.
    """
    shape = F.regexp_replace(
        F.regexp_extract(mention_text, P.DATE_SHAPE_PATTERN, 1), ",", ""
    )
    return F.when(~shape.endswith(" 0000"), F.try_to_date(shape, "MMMM d yyyy"))


def delivery_date(
    text: Column,
    mentions: Column,
    cues: Sequence[str] = P.DELIVERY_CUES,
    window: int = P.CUE_WINDOW,
) -> Column:
    """The first DATE mention after a delivery cue that reads as a date.

    ``mentions`` is an array of ``struct<start, label, text>``.  Mentions are
    tried in ascending ``(start, text)``; a mention qualifies when the
    ``window`` characters before its start, lower-cased, contain a cue (a
    substring test, so "unexpected" counts).  Unreadable mentions are
    skipped.
    """
    dates = F.array_sort(
        F.filter(
            F.coalesce(mentions, F.array().cast(MENTIONS)),
            lambda m: m["label"] == P.DATE_LABEL,
        )
    )
    cue_pattern = "|".join(re.escape(c) for c in cues)

    def read(m: Column) -> Column:
        has_cue = _cue_window(text, m["start"], window).rlike(cue_pattern)
        return F.when(has_cue, _month_date(m["text"]))

    return F.try_element_at(F.array_compact(F.transform(dates, read)), F.lit(1))


def signature(text: Column, mentions: Column) -> Column:
    """The last PERSON mention whose text first occurs after the midpoint.

    Mentions are tried from the largest start down (ties by text,
    descending).  The position tested is that of the mention text's first
    occurrence in the document, so a signer also named near the top is
    rejected.
    """
    persons = F.sort_array(
        F.filter(
            F.coalesce(mentions, F.array().cast(MENTIONS)), lambda m: m["label"] == P.PERSON_LABEL
        ),
        asc=False,
    )
    half = F.floor(F.length(text) / 2)
    late = F.filter(persons, lambda m: (F.call_function("instr", text, m["text"]) - 1) > half)
    return F.try_element_at(late, F.lit(1))["text"]


def closing_name(text: Column) -> Column:
    """The words after the first closing phrase, stripped, or NULL without one.

    The phrase match is case-sensitive and has no word boundary, so
    ``Best regards,`` gives ``regards`` and ``Best, 123`` gives the empty
    string.
    """
    match = F.regexp_substr(text, F.lit(P.CLOSING_PATTERN))
    return F.trim(F.regexp_extract(match, P.CLOSING_PATTERN, 1))


def customer(text: Column, signer: Column) -> Column:
    """The signer, else the name after a closing phrase, else ``Unknown``."""
    return F.coalesce(signer, closing_name(text), F.lit("Unknown"))
