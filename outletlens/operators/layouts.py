"""Declarative page layouts of the store-locator profiles.

A layout reads one page tree and returns plain values: a page ``status``, whether the
card container was found, whether a usable Next link exists, and the cards. Statuses are

* ``ok``                 the page was read (possibly with zero cards);
* ``fetch_failed``       no HTML was captured;
* ``missing_container``  the layout needs a container and the page has none;
* ``missing_field``      the layout fails the whole page when a card lacks a field.

Which of these a missing part produces is the profile's policy, written out below. Each
card carries ``card_pos``, its position among the cards the layout enumerates.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from outletlens.functions.markup import (
    Element, collapse, parse_html, strip, tag_class, tag_class_is, tag_is,
)

OK = "ok"
FETCH_FAILED = "fetch_failed"
MISSING_CONTAINER = "missing_container"
MISSING_FIELD = "missing_field"

#: The no-result banner text of the banner profile.
NO_RESULT_BANNER = "No result found."


@dataclass(frozen=True)
class CardLayout:
    """A dealer-card layout: ``fields`` name the card columns, in output order."""
    name: str
    fields: tuple
    read: Callable[[Element], tuple]

    def parse(self, html):
        """``(status, has_container, has_next, cards)`` for one page."""
        if html is None:
            return FETCH_FAILED, False, None, []
        return self.read(parse_html(html))


def _card(pos: int, **fields) -> dict:
    fields["card_pos"] = pos
    return fields


def _text_or_blank(node, trim=True) -> str:
    if node is None:
        return ""
    return strip(node.text()) if trim else node.text()


def _joined_stripped(node: Element) -> str:
    """Each text node trimmed, joined with nothing (words in separate tags fuse)."""
    return "".join(strip(t) for t in node.text_nodes())


# carousel: section.location-map-section div.slick-track > div.dealer-location-card ---------

def _carousel_reader(title_tag: str):
    def read(root: Element):
        section = root.find(tag_class("section", "location-map-section"))
        if section is None:
            return MISSING_CONTAINER, False, None, []
        track = section.find(tag_class("div", "slick-track"))
        if track is None:
            return OK, False, None, []
        cards = []
        for pos, card in enumerate(track.find_all(tag_class("div", "dealer-location-card"))):
            title = card.find(tag_class(title_tag, "dealer-location-card__title"))
            address = card.find(tag_class("p", "dealer-location-card__address"))
            email = card.find(tag_class("a", "dealer-location-card__email"))
            phone = card.find(tag_class("a", "dealer-location-card__phone"))
            if title is None or address is None or email is None or phone is None:
                return MISSING_FIELD, True, None, []
            cards.append(_card(pos, name=title.text(), address=address.text(),
                               email=email.text(), phone=phone.text()))
        return OK, True, None, cards
    return read


# paged: div.dl-branch-container-box a.dl-branch, Next link under li[class*=next] -----------

def _paged_next(root: Element) -> bool:
    for node in root.descendants():
        if (node.tag == "a" and node.parent is not None and node.parent.tag == "li"
                and "next" in (node.parent.get("class") or "")):
            return "disabled" not in (node.get("class") or "").lower()
    return False


def _read_paged(root: Element):
    has_next = _paged_next(root)
    box = root.find(tag_class("div", "dl-branch-container-box"))
    if box is None:
        return OK, False, has_next, []
    cards = []
    for pos, card in enumerate(box.find_all(tag_class("a", "dl-branch"))):
        cards.append(_card(
            pos,
            name=_text_or_blank(card.find(tag_class("h3", "branch-name"))),
            address=_text_or_blank(card.find(tag_class("div", "branch-info"))),
            phone=_text_or_blank(card.find(tag_class_is("span", "branch-wrap dl-call-click"))),
        ))
    return OK, True, has_next, cards


# complete: div.store-info-box anywhere; cards missing a field are skipped ------------------

def _read_complete(root: Element):
    has_next = any(a.text() == "Next" for a in root.find_all(tag_is("a")))
    cards = []
    for pos, card in enumerate(root.find_all(tag_class("div", "store-info-box"))):
        name = card.find(tag_class("li", "outlet-name"))
        address = card.find(tag_class("li", "outlet-address"))
        phone = card.find(tag_class("li", "outlet-phone"))
        if name is None or address is None or phone is None:
            continue
        cards.append(_card(pos, name=_joined_stripped(name), address=_joined_stripped(address),
                           phone=_joined_stripped(phone)))
    return OK, True, has_next, cards


# strict: any missing part fails the page ---------------------------------------------------

def _read_strict(root: Element):
    box = root.find(tag_class("ol", "DealerLocator_dealerItems__BAUqC"))
    if box is None:
        return MISSING_CONTAINER, False, None, []
    cards = []
    for pos, card in enumerate(box.find_all(tag_class("li", "DealerLocator_dealer__sO4Kv"))):
        name = card.find(tag_class("p", "DealerLocator_dealer__Name__IFmch"))
        address = card.find(tag_class("p", "DealerLocator_dealer__Address__TezsX"))
        if name is None or address is None:
            return MISSING_FIELD, True, None, []
        cards.append(_card(pos, name=strip(name.text()), address=strip(address.text())))
    return OK, True, None, cards


# banner: section.dealershipNearYou div.container > li, or the no-result banner ---------------

def _no_newlines(text: str) -> str:
    return text.replace("\n", "")


def _read_banner(root: Element):
    section = root.find(tag_class("section", "dealershipNearYou"))
    box = section.find(tag_class("div", "container")) if section is not None else None
    if box is None:
        return MISSING_CONTAINER, False, None, []
    if NO_RESULT_BANNER in box.text():
        return OK, True, None, [_card(0, name="", address="", phone="")]
    cards = []
    for pos, card in enumerate(box.find_all(tag_is("li"))):
        name = card.find(tag_is("h3"))
        address = card.find(tag_class("div", "adressPopup"))
        phone = card.find(tag_class("a", "mobNum"))
        if name is None or address is None or phone is None:
            return MISSING_FIELD, True, None, []
        cards.append(_card(pos, name=_no_newlines(name.text()), address=_no_newlines(address.text()),
                           phone=_no_newlines(phone.text())))
    return OK, True, None, cards


# nested: every descendant div of the first .slick-track -------------------------------------

def _read_nested(root: Element):
    track = root.find(tag_class(None, "slick-track"))
    if track is None:
        return MISSING_CONTAINER, False, None, []
    cards = []
    for pos, card in enumerate(track.find_all(tag_is("div"))):
        cards.append(_card(
            pos,
            name=_text_or_blank(card.find(tag_class("div", "experince-center-name"))),
            address=_text_or_blank(card.find(tag_class("div", "experince-center-address"))),
        ))
    return OK, True, None, cards


# multiline: div#dealer-list div.re-storelist-items -----------------------------------------

class _BadCard(Exception):
    pass


def _heading_without_badge(h2: Element) -> str:
    if h2.find(tag_is("span")) is not None:
        first = h2.children[0] if h2.children else None
        if first is None or isinstance(first, Element):
            raise _BadCard()
        return strip(first)
    return _joined_stripped(h2)


def _read_multiline(root: Element):
    box = root.find(lambda e: e.tag == "div" and e.get("id") == "dealer-list")
    if box is None:
        return MISSING_CONTAINER, False, None, []
    cards = []
    try:
        for pos, card in enumerate(box.find_all(tag_class("div", "re-storelist-items"))):
            store = card.find(tag_class("div", "store-name"))
            h2 = store.find(tag_is("h2")) if store is not None else None
            block = card.find(tag_class("div", "re-storelist-addr"))
            if h2 is None or block is None:
                raise _BadCard()
            name = _heading_without_badge(h2)
            lines = block.find_all(tag_is("p"))
            if len(lines) < 3:
                raise _BadCard()
            address = collapse(", ".join(_joined_stripped(p).rstrip(",") for p in lines[:3]))
            tel = block.find(lambda e: e.tag == "a" and (e.get("href") or "").startswith("tel:"))
            mail = block.find(lambda e: e.tag == "a" and (e.get("href") or "").startswith("mailto:"))
            if tel is None or mail is None:
                raise _BadCard()
            cards.append(_card(pos, name=name, address=address, phone=strip(tel.text()),
                               email=strip(mail.text())))
    except _BadCard:
        return MISSING_FIELD, True, None, []
    return OK, True, None, cards


# optional: section.latlong-leaflet-autocomplete-list; missing fields are '' -----------------

def _read_optional(root: Element):
    section = root.find(tag_class("section", "latlong-leaflet-autocomplete-list"))
    if section is None:
        return OK, False, None, []
    cards = []
    for pos, card in enumerate(section.find_all(tag_class("div", "latlong-leaflet-autocomplete-datalist"))):
        cards.append(_card(
            pos,
            name=_text_or_blank(card.find(tag_class("div", "storeName"))),
            address=_text_or_blank(card.find(lambda e: e.tag == "p" and e.class_contains("storeaddress"))),
            phone=_text_or_blank(card.find(tag_class("div", "latlong-list-phonenumber"))),
            mail=_text_or_blank(card.find(tag_class("div", "email-contact"))),
        ))
    return OK, True, None, cards


# icon: div[class="slick-list draggable"], first detail block, values beside icons ----------

class _SkipCard(Exception):
    pass


def _beside_icon(block: Element, icon_class: str) -> str:
    icon = block.find(tag_class_is("i", icon_class))
    if icon is None:
        return ""
    node = icon.next_sibling()
    if node is None:
        raise _SkipCard()
    return strip(node.text() if isinstance(node, Element) else node)


def _read_icon(root: Element):
    cards = []
    for pos, lst in enumerate(root.find_all(tag_class_is("div", "slick-list draggable"))):
        block = lst.find(tag_class("div", "dealers-info-content"))
        heading = block.find(tag_is("h4")) if block is not None else None
        if heading is None:
            continue
        try:
            address = _beside_icon(block, "fa-regular fa-map")
            phone = _beside_icon(block, "fa-solid fa-mobile-screen")
        except _SkipCard:
            continue
        cards.append(_card(pos, name=strip(heading.text()), address=address, phone=phone))
    return OK, True, None, cards


#: Card layouts by profile name.
CARD_LAYOUTS = {
    "carousel": CardLayout("carousel", ("name", "address", "email", "phone"), _carousel_reader("p")),
    "carousel_v1": CardLayout("carousel_v1", ("name", "address", "email", "phone"), _carousel_reader("h4")),
    "paged": CardLayout("paged", ("name", "address", "phone"), _read_paged),
    "complete": CardLayout("complete", ("name", "address", "phone"), _read_complete),
    "strict": CardLayout("strict", ("name", "address"), _read_strict),
    "banner": CardLayout("banner", ("name", "address", "phone"), _read_banner),
    "nested": CardLayout("nested", ("name", "address"), _read_nested),
    "multiline": CardLayout("multiline", ("name", "address", "phone", "email"), _read_multiline),
    "optional": CardLayout("optional", ("name", "address", "phone", "mail"), _read_optional),
    "optional_shard": CardLayout("optional_shard", ("name", "address", "phone", "mail"), _read_optional),
    "icon": CardLayout("icon", ("name", "address", "phone"), _read_icon),
}


# seed pages ------------------------------------------------------------------------------

def _by_id(tag: str, ident: str):
    return lambda e: e.tag == tag and e.get("id") == ident


#: Ordered list layouts: (container, item); a None container means the whole page.
LIST_LAYOUTS = {
    # city names listed on the locator's landing page
    "city_list": (_by_id("ul", "all_cityname"), tag_is("li")),
    # results of a search box
    "search_results": (tag_class("div", "gs_ta_results"), tag_is("li")),
    # autocomplete suggestions of a place search
    "suggestions": (None, tag_class(None, "latlong-leaflet-autocomplete-li")),
}


def read_list(html, layout: str = "city_list"):
    """Items of a page's list, ``[{pos, label}]``, labels with whitespace collapsed; empty
    labels and repeats stay. No container (or no HTML) gives no items."""
    if html is None:
        return []
    container_pred, item_pred = LIST_LAYOUTS[layout]
    root = parse_html(html)
    container = root if container_pred is None else root.find(container_pred)
    if container is None:
        return []
    return [{"pos": i, "label": collapse(node.text())} for i, node in enumerate(container.find_all(item_pred))]


def read_city_list(html):
    """Items of the first ``ul#all_cityname``: ``[{pos, label}]`` with whitespace collapsed."""
    return read_list(html, "city_list")


def _option_entries(nodes, value_attr):
    return [{"pos": i, "value": (node.get(value_attr, "") if value_attr else ""), "label": collapse(node.text())}
            for i, node in enumerate(nodes)]


def _labelled_items(root: Element, name: str):
    """Entries of a dropdown drawn as a labelled widget: every ``div`` whose class is exactly
    ``item`` inside any ``div`` sibling that follows the first ``label`` having a text node
    equal to ``name`` (later siblings included, as a following-sibling axis selects them)."""
    label = root.find(lambda e: e.tag == "label" and any(isinstance(c, str) and c == name for c in e.children))
    if label is None:
        return None
    siblings = label.parent.children
    after = siblings[siblings.index(label) + 1:]
    items = []
    for node in after:
        if isinstance(node, Element) and node.tag == "div":
            items.extend(node.find_all(tag_class_is("div", "item")))
    return items


def read_menu(html, layout: str = "select", name: str | None = None):
    """``(menu, [{pos, value, label}])`` of a page's dropdown; ``(None, [])`` without one.

    Layouts: ``select`` the first ``select`` (``name`` picks one by id), its ``option``
    entries with their ``value``; ``listbox`` the ``li`` entries of ``ul[role=listbox]``
    valued by ``data-value``; ``menu`` the ``div`` entries whose class contains ``option``
    inside ``.css-1nmdiq5-menu``; ``labelled`` the ``div.item`` entries after the ``label``
    whose text is ``name``. Labels have whitespace collapsed; a missing value is ''."""
    if html is None:
        return None, []
    root = parse_html(html)
    if layout == "select":
        pred = tag_is("select") if name is None else _by_id("select", name)
        select = root.find(pred)
        if select is None:
            return None, []
        return select.get("id"), _option_entries(select.find_all(tag_is("option")), "value")
    if layout == "listbox":
        box = root.find(lambda e: e.tag == "ul" and e.get("role") == "listbox")
        if box is None:
            return None, []
        items = box.find_all(lambda e: e.tag == "li" and "data-value" in e.attrs)
        return box.get("id"), _option_entries(items, "data-value")
    if layout == "menu":
        box = root.find(tag_class(None, "css-1nmdiq5-menu"))
        if box is None:
            return None, []
        items = box.find_all(lambda e: e.tag == "div" and "option" in (e.get("class") or ""))
        return box.get("id"), _option_entries(items, None)
    if layout == "labelled":
        items = _labelled_items(root, name)
        return (name, _option_entries(items, None)) if items is not None else (None, [])
    raise ValueError(f"unknown menu layout {layout!r}")


def read_city_tree(html):
    """States of ``div[class="o-em o-gf"]`` with the raw text of each city ``li`` under them."""
    if html is None:
        return []
    root = parse_html(html)
    top = root.find(tag_class_is("div", "o-em o-gf"))
    if top is None:
        return []
    states = []
    for pos, li in enumerate(top.find_all(tag_class_is("li", "o-m1 o-mo o-mO"))):
        label = li.find(tag_is("div"))
        states.append({
            "state_pos": pos,
            "state": label.text() if label is not None else None,
            "cities": [c.text() for c in li.find_all(tag_is("li"))],
        })
    return states
