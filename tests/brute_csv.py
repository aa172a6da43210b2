"""Plain Python parsing of export lines, used as the brute-force reference."""

import csv

MISSING = {"", "NA", "NULL", "nan", "N/A"}


def decode(b: bytes) -> str:
    try:
        text = b.decode("utf-8")
    except UnicodeDecodeError:
        text = b.decode("latin-1")
    return text[:-1] if text.endswith("\r") else text


def parse(b: bytes, width: int):
    """(reason, fields) for one data line; fields are raw text."""
    text = decode(b)
    try:
        fields = next(csv.reader([text], quotechar='"', doublequote=True, strict=True))
    except csv.Error:
        return "bad_quote", None
    if text.count('"') % 2:
        return "bad_quote", None
    if len(fields) != width:
        return "field_count", None
    return None, fields
