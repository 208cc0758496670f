"""XML documents held in a table: well-formedness, contact flattening and records.

Documents are parsed on the executors with the standard library's expat-based
parser, in Arrow batches (``mapInArrow``); one document is the unit of work, so a
document must fit in one task. Everything after the per-document walk (column
selection, counting, deduplication) is Spark.

Flattening walks an element's subtree in pre-order into a name -> value map where
the first value per name wins. An element with attributes gives its first
attribute, then its own text under its tag name, then its other attributes; one
without attributes gives its text. Absent or empty text gives nothing, white-space
only text counts, tail text is ignored, and attribute and tag names share one
namespace. Entities are decoded by the parser.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from datetime import date
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The contact fields loaded as columns.
CONTACT_FIELDS = ["id", "type", "name", "email", "phone", "kind", "unit", "title", "maiden", "note"]

_FLUSH_ROWS = 4096


def parse(text):
    """The root element, or None when the text is not well-formed XML.

    Only syntax counts: names are taken as written, so a prefix needs no declaration.
    """
    if text is None:
        return None
    tree, parser = ET.TreeBuilder(), expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = tree.start, tree.end
    parser.CharacterDataHandler = tree.data
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, ValueError):
        return None
    return tree.close()


def _named_values(element) -> list[tuple[str, str]]:
    """What one element contributes: its first attribute, its text, its other attributes."""
    attributes = list(element.items())
    text = [(element.tag, element.text)] if element.text else []
    return attributes[:1] + text + attributes[1:]


def flatten_into(element, out: dict) -> dict:
    """Add the values of ``element`` and all elements in it to ``out``, first value per name winning."""
    for inner in element.iter():
        for name, value in _named_values(inner):
            out.setdefault(name, value)
    return out


def _batches(rows, schema):
    import pyarrow as pa

    cols = {f.name: [] for f in schema}
    n = 0
    for row in rows:
        for f, v in zip(schema, row):
            cols[f.name].append(v)
        n += 1
        if n >= _FLUSH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(cols[f.name], type=f.type) for f in schema], schema=schema)
            cols = {f.name: [] for f in schema}
            n = 0
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(cols[f.name], type=f.type) for f in schema], schema=schema)


def _texts(batches):
    """(doc_id, xml) of each document; only one text at a time becomes a Python string."""
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("xml")):
            yield doc_id.as_py(), text.as_py()


def _per_document(docs: DataFrame, emit, ddl: str, arrow_schema) -> DataFrame:
    """Run ``emit(doc_id, root_or_None)`` -> rows over every document, in Arrow batches."""

    def run(batches):
        def rows():
            for doc_id, text in _texts(batches):
                yield from emit(doc_id, parse(text))

        yield from _batches(rows(), arrow_schema)

    return docs.select("doc_id", "xml").mapInArrow(run, ddl)


def _pa():
    import pyarrow as pa

    return pa


def well_formed(docs: DataFrame) -> DataFrame:
    """(doc_id, well_formed) for every document."""
    pa = _pa()
    schema = pa.schema([("doc_id", pa.int64()), ("well_formed", pa.bool_())])

    def emit(doc_id, root):
        yield (doc_id, root is not None)

    return _per_document(docs, emit, "doc_id bigint, well_formed boolean", schema)


def malformed(docs: DataFrame) -> DataFrame:
    """Documents that are not well-formed XML 1.0, with their other columns."""
    bad = well_formed(docs).where(~F.col("well_formed")).select("doc_id")
    return docs.join(bad, "doc_id", "left_semi")


def _select(root, tag: str, path: str | None):
    """Elements named ``tag`` at any depth (root included), or those ``path`` finds.

    ``path`` is an ElementTree path relative to the root, such as 'contact' (children
    of the root) or './/contact' (descendants).
    """
    return root.findall(path) if path is not None else root.iter(tag)


def contact_maps(docs: DataFrame, tag: str = "contact", strip: bool = True, path: str | None = None,
                 mark_malformed: bool = False) -> DataFrame:
    """One row per element named ``tag`` at any depth of every well-formed document
    (or per element ``path`` selects).

    Columns: doc_id, position (1-based, document order) and fields, the flattened
    map; values lose outer white space when ``strip``. With ``mark_malformed``, a document
    that is not well-formed gives one row with neither position nor fields.
    """
    pa = _pa()
    schema = pa.schema(
        [("doc_id", pa.int64()), ("position", pa.int32()), ("fields", pa.map_(pa.string(), pa.string()))]
    )

    def emit(doc_id, root):
        if root is None:
            if mark_malformed:
                yield (doc_id, None, None)
            return
        for pos, el in enumerate(_select(root, tag, path), start=1):
            found = flatten_into(el, {})
            if strip:
                found = {k: v.strip() for k, v in found.items()}
            yield (doc_id, pos, list(found.items()))

    return _per_document(docs, emit, "doc_id bigint, position int, fields map<string,string>", schema)


def read_xml_records(docs: DataFrame, path: str | None = None, columns=None, tag: str = "contact",
                     mark_malformed: bool = False) -> DataFrame:
    """Flattened, stripped records of the selected elements.

    Without ``columns`` the record is the ``fields`` map, because the names are
    data-dependent; with ``columns`` one string column per requested name, NULL
    when absent. ``mark_malformed`` as in ``contact_maps``.
    """
    maps = contact_maps(docs, tag, path=path, mark_malformed=mark_malformed)
    if columns is None:
        return maps
    return maps.select("doc_id", "position", *[F.try_element_at("fields", F.lit(c)).alias(c) for c in columns])


def field_names(docs: DataFrame, tag: str = "contact") -> DataFrame:
    """Every field name of the flattened records, with how many records carry it."""
    maps = contact_maps(docs, tag, strip=False)
    return (
        maps.select(F.explode(F.map_keys("fields")).alias("name"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def fold_xml_first(docs: DataFrame, tag: str = "contact", seed: dict | None = None,
                   path: str | None = None) -> DataFrame:
    """Per document, the ``tag`` children of the root folded into one map.

    ``path`` (an ElementTree path) overrides the default of the root's ``tag``
    children. Seed entries win, then the first value in document order; values are
    not stripped. One row per (doc_id, name, value); documents without such elements
    or not well-formed give no rows.
    """
    pa = _pa()
    schema = pa.schema([("doc_id", pa.int64()), ("name", pa.string()), ("value", pa.string())])
    start = dict(seed or {})

    def emit(doc_id, root):
        if root is None:
            return
        elements = root.findall(path if path is not None else tag)
        if not elements:
            return
        found = dict(start)
        for el in elements:
            flatten_into(el, found)
        for name, value in found.items():
            yield (doc_id, name, value)

    return _per_document(docs, emit, "doc_id bigint, name string, value string", schema)


def record_vars(docs: DataFrame, root_tag: str = "records", record_tag: str = "record",
                var_tag: str = "var", name_attr: str = "var_name") -> DataFrame:
    """Record-format documents as rows: doc_id, record (1-based), var_name, value.

    Only well-formed documents whose root is ``root_tag``; one row per ``var_tag``
    child of each ``record_tag`` child of the root. Values are not stripped; an empty
    element gives NULL; a missing name attribute gives a NULL var_name.
    """
    pa = _pa()
    schema = pa.schema(
        [("doc_id", pa.int64()), ("record", pa.int32()), ("var_name", pa.string()), ("value", pa.string())]
    )

    def emit(doc_id, root):
        if root is None or root.tag != root_tag:
            return
        for pos, rec in enumerate(root.findall(record_tag), start=1):
            for var in rec.findall(var_tag):
                yield (doc_id, pos, var.get(name_attr), var.text if var.text else None)

    return _per_document(docs, emit, "doc_id bigint, record int, var_name string, value string", schema)


def record_fields(docs: DataFrame, names: list[str], mark_malformed: bool = False, root_tag: str = "records",
                  record_tag: str = "record", var_tag: str = "var", name_attr: str = "var_name") -> DataFrame:
    """One row per record of the record-format documents: doc_id, record (1-based) and ``names``.

    Each field is the first non-empty text among the record's elements of exactly that
    name, not stripped; NULL if there is none. With ``mark_malformed``, a document that is
    not well-formed gives one row without a record number.
    """
    pa = _pa()
    fields = [pa.field(name, pa.string()) for name in names]
    schema = pa.schema([pa.field("doc_id", pa.int64()), pa.field("record", pa.int32()), *fields])

    def emit(doc_id, root):
        if root is None:
            if mark_malformed:
                yield (doc_id, None, *(None for _ in names))
            return
        for position, record in enumerate(root.findall(record_tag) if root.tag == root_tag else (), start=1):
            found = {}
            for var in record.findall(var_tag):
                if var.text:
                    found.setdefault(var.get(name_attr), var.text)
            yield (doc_id, position, *(found.get(name) for name in names))

    ddl = ", ".join(["doc_id bigint", "record int", *(f"`{name}` string" for name in names)])
    return _per_document(docs, emit, ddl, schema)


def _calendar_date(text):
    """The date that ``text`` names as YYYY-MM-DD, else None."""
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def dated_contacts(docs: DataFrame, columns: list[str], mark_malformed: bool = False, root_tag: str = "directory",
                   date_attr: str = "exported", tag: str = "contact", id_attr: str = "id") -> DataFrame:
    """Contacts of the exports that carry a date: doc_id, position, exported, contact_id and ``columns``.

    Only documents whose root is ``root_tag`` with a calendar date in ``date_attr`` count,
    and only contacts whose own ``id_attr`` is more than white space. The columns are the
    flattened, stripped values, NULL when absent. ``mark_malformed`` as in ``contact_maps``.
    """
    pa = _pa()
    named = [("contact_id", "string"), *((c, "string") for c in columns)]
    schema = pa.schema(
        [("doc_id", pa.int64()), ("position", pa.int32()), ("exported", pa.date32()), *((n, pa.string()) for n, _ in named)]
    )

    def emit(doc_id, root):
        if root is None:
            if mark_malformed:
                yield (doc_id, *(None for _ in range(len(named) + 2)))
            return
        exported = _calendar_date(root.get(date_attr)) if root.tag == root_tag else None
        if exported is None:
            return
        for position, element in enumerate(root.iter(tag), start=1):
            own_id = (element.get(id_attr) or "").strip()
            if own_id:
                found = flatten_into(element, {})
                values = (found[c].strip() if c in found else None for c in columns)
                yield (doc_id, position, exported, own_id, *values)

    ddl = ", ".join(["doc_id bigint", "position int", "exported date", *(f"`{n}` {t}" for n, t in named)])
    return _per_document(docs, emit, ddl, schema)
