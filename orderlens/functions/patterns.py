"""Text patterns and word lists that define what the extractors accept.

All patterns are Java regular expressions, evaluated inside Spark's
``regexp_*`` functions so that extraction stays JVM-side.
"""

from __future__ import annotations

# The PO number: the digits right after the first "PO_" in a file name.
PO_NUMBER_PATTERN = r"PO_([0-9]+)"

# White space of any script, such as the non-breaking space of pasted texts.
SPACE = r"[\s\x1C-\x1F\x85\p{Z}]"

# One standard item line: "<qty> units of <name> (Item Code: <code>)", in any
# case; the name is any run without "(" and may span lines.
ITEM_PATTERN = "(?i)" + f"{SPACE}+".join(
    (r"([0-9]++)", "units", r"of", r"([^(]+)\(Item", r"Code:", r"([A-Za-z0-9-]+)\)")
)

# Sentence boundaries for the fallback item reader: a newline, or the white
# space after a sentence-ending mark.
SENTENCE_SPLIT_PATTERN = r"\n|(?<=[.!?])\s+"

# Fallback quantity: a run of ASCII digits (not part of a longer token)
# followed by white space and the word "units" in any case.
FALLBACK_QUANTITY_PATTERN = r"(?<![0-9A-Za-z,.])([0-9]+)\s+(?i:units)(?![A-Za-z0-9_])"

# Fallback code marker, written exactly so (case and single spaces).
FALLBACK_CODE_PATTERN = r"\(Item Code: ([A-Za-z0-9-]+)\)"

# Words whose presence shortly before a DATE mention marks a delivery date.
DELIVERY_CUES: tuple[str, ...] = ("delivery", "required", "expected")

# How many characters before a DATE mention are searched for a cue.
CUE_WINDOW = 20

# The date shape inside a DATE mention: "<Month> <d or dd>[,] <yyyy>".
DATE_SHAPE_PATTERN = r"([A-Za-z]+ \d{1,2},? \d{4})"

# Closing phrases that precede a signer's name, in the order they are tried
# as alternatives, and the pattern that reads the name after them.
CLOSING_WORDS: tuple[str, ...] = ("Best", "Regards", "Sincerely")
CLOSING_PATTERN = f"(?:{'|'.join(CLOSING_WORDS)}),?{SPACE}*([A-Za-z ]+)"

# The names of the entity labels read by the extractors.
DATE_LABEL = "DATE"
PERSON_LABEL = "PERSON"
