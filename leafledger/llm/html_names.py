"""Classify HTML tags by how they delimit text and whether they mark non-content elements."""

import re
from typing import NamedTuple

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements used for body text rather than page layout.
PROSE_TAGS = frozenset(
    (*HEADING_TAGS, *"blockquote dd dl dt figcaption figure li ol p pre ul".split())
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable text.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Elements treated as non-content regardless of what they contain.
NON_CONTENT_TAGS = frozenset(("aside", "dialog", "footer", "menu", "nav"))

# Keywords in class, id and role attributes. They indicate, respectively, non-content around an
# article, the article itself, and the position or layout of any element.
_NON_CONTENT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "foot footer masthead menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget widgets".split()
)
_ARTICLE_WORDS = frozenset(("article", "content", "entry", "post", "story"))
_NEUTRAL_WORDS = _ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box buttons column container form global inline inner "
    "item items left links list main outer page panel posts primary reader right secondary section "
    "side site slot text thread top unit user wrap wrapper".split()
)

_TAG = re.compile(r"(/?)([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Tag(NamedTuple):
    """A start or end tag.

    ``names_furniture`` is set if a class, id or role has only non-content keywords once neutral
    words are removed, as in ``comment-list``. ``hints`` is a weaker signal, set if one contains
    any non-content keyword, as in ``related-work`` or ``comments-open``.
    """

    name: str
    is_end: bool = False
    is_hidden: bool = False
    is_main: bool = False
    is_header: bool = False
    names_furniture: bool = False
    hints: bool = False


def parse_tag(markup: str) -> Tag:
    """Parse a tag from the text between its angle brackets."""
    tag_match = _TAG.match(markup)
    name = tag_match[2].lower()
    if name == "svg" and markup.endswith("/"):
        return Tag("img")
    if tag_match[1] or name in ("html", "body"):
        return Tag(name, is_end=bool(tag_match[1]))
    attribute_pairs = _ATTRIBUTE.findall(markup, tag_match.end())
    attributes = {
        key.lower(): value.strip("\"'") for key, value in reversed(attribute_pairs)
    }
    token_sets = _tokenize_names(
        f"{attributes.get('class', '')} {attributes.get('role', '')}"
    )
    id_token_sets = _tokenize_names(attributes.get("id", ""))
    words = set().union(*token_sets, *id_token_sets)
    # The id of a heading or section is usually just a slug of its title.
    id_is_slug = name == "section" or name in HEADING_TAGS
    token_sets += [
        tokens for tokens in id_token_sets if not id_is_slug or tokens == {"comments"}
    ]

    non_neutral_sets = [tokens - _NEUTRAL_WORDS for tokens in token_sets]
    is_article = any(
        tokens & _ARTICLE_WORDS and tokens <= _NEUTRAL_WORDS for tokens in token_sets
    )
    is_non_content = (
        any(tokens and tokens <= _NON_CONTENT_WORDS for tokens in non_neutral_sets)
        and not is_article
    )
    return Tag(
        name,
        is_hidden="hidden" in attributes
        or bool(_INVISIBLE.search(attributes.get("style", ""))),
        is_main=name == "main" or attributes.get("role") == "main",
        is_header="header" in (name, *words) and not words & _ARTICLE_WORDS,
        names_furniture=is_non_content or name == "form" or name in NON_CONTENT_TAGS,
        hints=bool(words & _NON_CONTENT_WORDS),
    )


def _tokenize_names(names: str) -> list[set[str]]:
    return [set(map(str.lower, _NAME_WORD.findall(name))) for name in names.split()]
