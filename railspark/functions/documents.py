"""Parse the text of one fetched file.  The functions need no Spark and travel to the workers inside the task."""

from __future__ import annotations

import csv
import io
from xml.etree import ElementTree

from pyspark.sql.types import ArrayType, StructType


def element_fields(node: ElementTree.Element, dtype: StructType) -> tuple:
    """Attributes and direct children of an element, as the fields of ``dtype``."""
    return tuple(
        [element_fields(child, f.dataType.elementType) for child in node.findall(f.name)] or None
        if isinstance(f.dataType, ArrayType)
        else node.get(f.name)
        for f in dtype.fields
    )


def timetable_fields(content: str, dtype: StructType) -> tuple | None:
    """The fields of a timetable document; None if it is not well-formed or has another root."""
    try:
        root = ElementTree.fromstring(content)
    except ElementTree.ParseError:
        return None
    return element_fields(root, dtype) if root.tag == "timetable" else None


def override_records(content: str) -> list[tuple]:
    """Feed name and target of every record of an override list, numbered from 2 (the header is 1)."""
    records = csv.DictReader(io.StringIO(content.lstrip("\ufeff"), newline=""))
    return [(n, r.get("xml_station_name"), r.get("matched_station")) for n, r in enumerate(records, start=2)]
