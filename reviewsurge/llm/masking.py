"""Replacing spans of a text by placeholders, in built-in functions only."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

# In this encoding every code point has the same size, so a cut needs no search from the start.
ENCODING, POINT_BYTES = "UTF-32", 4


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with ``<KIND>`` in place of each span, in time linear in its length.

    Spans have a ``kind``, ``start`` and exclusive ``end`` in code points, and come in any order.
    Overlapping spans become one placeholder, that of the first by start and then by kind. A text
    that is null, or whose spans are null or empty, stays as it is.
    """

    def opening(span: Column) -> Column:
        placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(span["start"].alias("start"), placeholder.alias("placeholder"))

    def rewritten(points: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = F.substring(
                points, start * POINT_BYTES + 1, (end - start) * POINT_BYTES
            )
            # The decoder swallows one byte order mark, which must not be the text's own.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), ENCODING)

        def up_to(end: Column, span: Column) -> Column:
            gap = F.concat(between(end, span["start"]), span["placeholder"])
            return F.when(end <= span["start"], gap)

        # With starts and ends sorted apart, a gap lies wherever an end precedes the next start.
        ends = F.sort_array(F.array_append(spans["end"].cast("array<int>"), 0))
        parts = F.zip_with(ends, F.sort_array(F.transform(spans, opening)), up_to)
        rest = between(F.array_max(ends), (F.length(points) / POINT_BYTES).cast("int"))
        return F.concat(F.array_join(parts, ""), rest)

    # As the argument of a lambda, the text is encoded once and not once for each span.
    points = F.array(F.encode(F.make_valid_utf8(text), ENCODING))
    return F.when(F.size(spans) > 0, F.transform(points, rewritten)[0]).otherwise(text)
