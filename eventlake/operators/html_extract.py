"""Element selection for the HTML feed formats, run per Arrow batch inside tasks.

Each extractor reads one document and returns raw strings (visible text
joined by spaces, attribute values, script contents) with their document
position.  Cleaning, date reading, link resolution and classification happen
afterwards in Spark column expressions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from eventlake.functions import markup
from eventlake.functions.markup import Element, parse_html
from eventlake.session import ship_to_workers

ship_to_workers(markup, __name__)


def _is_event_scope(el: Element) -> bool:
    return "itemscope" in el.attrs and "schema.org/Event" in el.attrs.get("itemtype", "")


def _prop(name: str):
    return lambda el: el.attrs.get("itemprop") == name


def _text_or_none(el: Element | None) -> str | None:
    return None if el is None else el.text(" ")


# -- library event cards --------------------------------------------------------
LIBRARY_CARD_FIELDS = (
    "item_pos int, title_text string, href string, date_text string, time_text string, card_text string, "
    "branch_text string, category_text string, body_text string"
)


def _card_title_link(el: Element) -> bool:
    if el.tag != "a":
        return False
    if "/event/" in el.attrs.get("href", "") and "href" in el.attrs:
        return True
    return any(a.has_class("lc-event__title") or a.tag in ("h2", "h3") for a in el.ancestors())


def library_cards(document: str) -> list[dict]:
    root = parse_html(document)
    out = []
    cards = [el for el in root.descendants() if el.tag == "article" and "lc-event" in el.attrs.get("class", "")]
    for pos, card in enumerate(cards):
        link = card.find(_card_title_link)
        date_el = card.find(lambda e: e.has_class("lc-event__date") or e.has_class("lc-event__month-summary") or e.tag == "time")
        time_el = card.find(lambda e: e.has_class("lc-event-info-item--time") or e.has_class("lc-event__time") or e.tag == "time")
        branch = card.find(lambda e: e.has_class("lc-event__branch"))
        category = card.find(lambda e: e.has_class("lc-event__program-types"))
        body = card.find(lambda e: e.has_class("lc-event__body") or e.has_class("field--name-body"))
        out.append(
            {
                "item_pos": pos,
                "title_text": _text_or_none(link),
                "href": None if link is None else link.attrs.get("href"),
                "date_text": _text_or_none(date_el),
                "time_text": _text_or_none(time_el),
                "card_text": card.text(" "),
                "branch_text": _text_or_none(branch),
                "category_text": _text_or_none(category),
                "body_text": _text_or_none(body),
            }
        )
    return out


# -- schema.org Event microdata -----------------------------------------------------
MICRODATA_FIELDS = (
    "item_pos int, name_text string, start_text string, description_text string, location_text string, href string"
)


def microdata_events(document: str) -> list[dict]:
    root = parse_html(document)
    out = []
    blocks = [el for el in root.descendants() if _is_event_scope(el)]
    for pos, block in enumerate(blocks):
        loc_scope = block.find(_prop("location"))
        loc_name = None if loc_scope is None else loc_scope.find(_prop("name"))
        container = next((a for a in block.ancestors() if a.tag == "li"), None) or block.parent
        link = None if container is None else container.find(lambda e: e.tag == "a" and "href" in e.attrs)
        out.append(
            {
                "item_pos": pos,
                "name_text": _text_or_none(block.find(_prop("name"))),
                "start_text": _text_or_none(block.find(_prop("startDate"))),
                "description_text": _text_or_none(block.find(_prop("description"))),
                "location_text": _text_or_none(loc_name),
                "href": None if link is None else link.attrs.get("href"),
            }
        )
    return out


DETAIL_FIELDS = "description_text string, location_text string"


def _in_event_scope(el: Element) -> bool:
    return any(_is_event_scope(a) for a in el.ancestors())


def detail_page(document: str) -> list[dict]:
    """The first description and location properties inside any Event scope of a detail page."""
    root = parse_html(document)
    desc = root.find(lambda e: e.attrs.get("itemprop") == "description" and _in_event_scope(e))
    loc = root.find(lambda e: e.attrs.get("itemprop") == "location" and _in_event_scope(e))
    return [{"description_text": _text_or_none(desc), "location_text": _text_or_none(loc)}]


# -- venue event cards --------------------------------------------------------------
VENUE_CARD_FIELDS = (
    "item_pos int, title_text string, data_date string, data_type string, id_attr string, "
    "caption_text string, paragraph_texts array<string>"
)


def venue_cards(document: str) -> list[dict]:
    root = parse_html(document)
    out = []
    cards = [el for el in root.descendants() if el.has_class("single-event")]
    for pos, card in enumerate(cards):
        title = card.find(lambda e: e.has_class("single-event__title"))
        caption = card.find(lambda e: e.has_class("single-event__caption"))
        out.append(
            {
                "item_pos": pos,
                "title_text": _text_or_none(title),
                "data_date": card.attrs.get("data-date"),
                "data_type": card.attrs.get("data-type"),
                "id_attr": card.attrs.get("id"),
                "caption_text": _text_or_none(caption),
                "paragraph_texts": [p.text(" ") for p in card.find_all(lambda e: e.tag == "p")],
            }
        )
    return out


# -- JSON-LD script blocks ------------------------------------------------------------
JSONLD_FIELDS = "script_pos int, script_text string"


def jsonld_scripts(document: str) -> list[dict]:
    root = parse_html(document)
    scripts = [
        el for el in root.descendants() if el.tag == "script" and el.attrs.get("type", "").lower() == "application/ld+json"
    ]
    return [{"script_pos": pos, "script_text": el.string()} for pos, el in enumerate(scripts)]


EXTRACTORS = {
    "library_cards": (library_cards, LIBRARY_CARD_FIELDS),
    "microdata": (microdata_events, MICRODATA_FIELDS),
    "detail": (detail_page, DETAIL_FIELDS),
    "venue_cards": (venue_cards, VENUE_CARD_FIELDS),
    "jsonld": (jsonld_scripts, JSONLD_FIELDS),
}


def extract(df: DataFrame, kind: str, body_col: str, keep: list[str]) -> DataFrame:
    """Run one extractor over ``body_col``; each output row repeats the ``keep`` columns of its input row.

    Rows with a null body produce nothing.  The work is spread over the
    partitions ``df`` already has and streams one Arrow batch at a time.
    """
    extractor, ddl = EXTRACTORS[kind]
    fields = _parse_datatype_string(ddl)
    src = df.select(*keep, body_col)
    out_schema = StructType([src.schema[c] for c in keep] + list(fields.fields))
    arrow_schema = to_arrow_schema(out_schema)
    field_names = [f.name for f in fields.fields]

    def run(batches):
        for batch in batches:
            cols = {name: batch.column(name).to_pylist() for name in keep + [body_col]}
            out = {name: [] for name in keep + field_names}
            for i, body in enumerate(cols[body_col]):
                if body is None:
                    continue
                for rec in extractor(body):
                    for k in keep:
                        out[k].append(cols[k][i])
                    for name in field_names:
                        out[name].append(rec.get(name))
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return src.mapInArrow(run, out_schema)
