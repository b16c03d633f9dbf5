"""Read advert cards from the HTML of a result page."""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose start ends an open paragraph.
BLOCKS = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                   "pre section table ul".split())
UNSEEN = ("script", "style", "template")
TITLE_LINKS = ("url-title-d", "url-title-m")


class CardParser(HTMLParser):
    """Collects the parts of every card (``div[itemprop=item]``) while it follows the open elements.

    A card reaches to the start of the next one, so a missing or an extra end tag loses none.  Comments and
    scripts are no text, character references are decoded, and left out end tags of list
    items and paragraphs are understood.  The text of an element is that of all its text nodes, joined by
    single spaces.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards: list[dict] = []
        self._open: list[tuple[str, list[str] | None]] = []  # tag, and its text if somebody wants it

    def _want(self, name: str) -> list[str] | None:
        """Start collecting a card's text ``name``, unless there already is one."""
        return None if name in self.cards[-1] else self.cards[-1].setdefault(name, [])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given: dict[str, str] = {}
        for name, value in attrs:
            given.setdefault(name, value or "")  # of repeated attributes the first counts
        prop, classes = given.get("itemprop"), given.get("class", "").split()
        if tag == "div" and prop == "item":
            self.cards.append({"details": []})
            self._open = []
        if not self.cards:
            return
        card, text = self.cards[-1], None
        if tag in BLOCKS:
            self._end("p", within=("div", "li", "td"))
        if tag == "li":
            self._end("li", within=("ul", "ol"))
        if "property-details" in classes:
            card.setdefault("url_href", given.get("data-href", ""))
        if tag == "meta" and prop == "mainEntityOfPage":
            card.setdefault("url_meta", given.get("content", ""))
        elif tag == "meta" and prop == "price":
            card.setdefault("price_meta", given.get("content", ""))
        elif tag == "a":
            for link in TITLE_LINKS:
                if link in classes and link not in card:
                    card[link] = given.get("title", "").strip()
                    card["heading"] = link
        elif tag == "h2" and card.get("heading"):
            text = self._want(card.pop("heading") + " h2")
        elif tag == "h6":
            text = self._want("price_text")
        elif tag == "span" and "tipi" in classes:
            text = self._want("building_type")
        elif tag == "p" and prop == "description":
            text = self._want("description")
        elif tag == "ul" and prop == "disambiguatingDescription" and "list" not in card:
            text = card["list"] = []
        elif tag == "li" and any(opened is card.get("list") for _, opened in self._open if opened is not None):
            text = []
            card["details"].append([None, text])
        elif tag == "img":
            wanted = [id(opened) for _, opened in self._open if opened is not None]
            for item in card["details"]:
                if item[0] is None and id(item[1]) in wanted:
                    item[0] = (given.get("src", "") + given.get("data-src", "")).lower()
        if tag not in VOID:
            self._open.append((tag, text))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes void elements only, and those stay closed anyway

    def _end(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag``, and all in it, unless an element of ``within`` lies between."""
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return
            if self._open[i][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        self._end(tag)

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] not in UNSEEN:
            for _, text in self._open:
                if text is not None:
                    text.append(data)


def read_cards(html: str | None) -> list[dict]:
    """Raw strings of every card on a page, in order; what a card lacks or leaves blank is missing.

    ``details`` lists (lower-cased image address, text) of the list items that have an image.
    """
    parser = CardParser()
    parser.feed(html or "")
    parser.close()
    out = []
    for card in parser.cards:
        plain = {name: " ".join(" ".join(part).split()) if isinstance(part, list) else part
                 for name, part in card.items() if name != "details"}
        titles = (plain.get(link) or plain.get(f"{link} h2") for link in TITLE_LINKS)
        plain["title"] = next(filter(None, titles), None)
        out.append({name: part for name, part in plain.items() if part} | {
            "details": [(image, " ".join(" ".join(text).split())) for image, text in card["details"] if image is not None]})
    return out
