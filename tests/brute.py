"""Plain-Python versions of the lookup rules, for comparison with Spark."""

from __future__ import annotations

import json
import re

import pandas as pd

WS = re.compile(r"^\s+|\s+\Z")

TITLE_NO_HIT = dict(api_found=False, api_title="Unknown", api_author="Unknown Author",
                    api_authors_all="Unknown Author", api_first_publish_year=2020, api_isbn="0",
                    api_isbn_all="0", api_publisher="Unknown Publisher",
                    api_publishers_all="Unknown Publisher", api_language="en",
                    api_number_of_pages=200, api_subject="General", api_edition_count=1,
                    api_has_fulltext=False, api_search_url="https://openlibrary.org/")


def key_of(title):
    if title is None:
        return None
    k = WS.sub("", title)
    if k == "" or k.lower() == "nan":
        return None
    return k


def _load(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _list(v):
    return v if isinstance(v, list) and len(v) > 0 else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and abs(v) < 2**31 else None


def title_values(body):
    data = _load(body)
    docs = data.get("docs") if isinstance(data, dict) else None
    if not isinstance(docs, list) or not docs:
        return dict(TITLE_NO_HIT)
    doc = docs[0] if isinstance(docs[0], dict) else {}

    def first(name, default):
        lst = _list(doc.get(name))
        v = _text(lst[0]) if lst else None
        return default if v is None else v

    def joined(name, n, default):
        lst = _list(doc.get(name))
        if not lst:
            return default
        return ", ".join(_text(x) for x in lst[:n] if x is not None)

    title = doc.get("title")
    key = doc.get("key")
    fulltext = doc.get("has_fulltext")
    return dict(
        api_found=True,
        api_title="Unknown" if title is None else _text(title),
        api_author=first("author_name", "Unknown Author"),
        api_authors_all=joined("author_name", None, "Unknown"),
        api_first_publish_year=2020 if _int(doc.get("first_publish_year")) is None
        else _int(doc.get("first_publish_year")),
        api_isbn=first("isbn", "0"),
        api_isbn_all=joined("isbn", 3, "0"),
        api_publisher=first("publisher", "Unknown"),
        api_publishers_all=joined("publisher", 3, "Unknown"),
        api_language=first("language", "en"),
        api_number_of_pages=200 if _int(doc.get("number_of_pages_median")) is None
        else _int(doc.get("number_of_pages_median")),
        api_subject=joined("subject", 5, "General"),
        api_edition_count=1 if _int(doc.get("edition_count")) is None else _int(doc.get("edition_count")),
        api_has_fulltext=fulltext if isinstance(fulltext, bool) else False,
        api_search_url=("https://openlibrary.org" + _text(key)) if key not in (None, "")
        else "https://openlibrary.org/",
    )


def docs_hit(body):
    data = _load(body)
    docs = data.get("docs") if isinstance(data, dict) else None
    return isinstance(docs, list) and len(docs) > 0


def items_hit(body):
    data = _load(body)
    items = data.get("items") if isinstance(data, dict) else None
    return isinstance(items, list) and len(items) > 0


def volume_values(body):
    if not items_hit(body):
        return dict(found=False, google_rating=0.0, google_ratings_count=0, google_page_count=0,
                    google_categories="Unknown", google_description="")
    item = _load(body)["items"][0]
    info = item.get("volumeInfo") if isinstance(item, dict) else None
    info = info if isinstance(info, dict) else {}
    rating = info.get("averageRating")
    cats = info.get("categories")
    desc = info.get("description")
    return dict(
        found=True,
        google_rating=float(rating) if isinstance(rating, (int, float)) and not isinstance(rating, bool)
        else 0.0,
        google_ratings_count=_int(info.get("ratingsCount")) or 0,
        google_page_count=_int(info.get("pageCount")) or 0,
        google_categories="Unknown" if not isinstance(cats, list)
        else ", ".join(_text(c) for c in cats if c is not None),
        google_description=_text(desc) if desc is not None else "",
    )


def first_replies(replies: pd.DataFrame, keys: list[str]) -> dict:
    out = {}
    for r in replies.sort_values("reply_id").itertuples(index=False):
        k = tuple(getattr(r, c) for c in keys)
        out.setdefault(k, r)
    return out


def fetch_titles(staging: pd.DataFrame, replies: pd.DataFrame) -> dict:
    keys = {key_of(t) for t in staging["title"]} - {None}
    rep = first_replies(replies, ["query_title", "attempt"])
    out = {}
    for k in keys:
        attempts, body, outcome = 0, None, "failed"
        for a in (1, 2, 3):
            attempts = a
            r = rep.get((k, a))
            if r is not None and r.status == "ok":
                body = r.body
                outcome = "hit" if docs_hit(body) else "miss"
                break
        out[k] = (attempts, outcome, body)
    return out


def isbn_of(api_isbn):
    if api_isbn is None:
        return None
    v = api_isbn.replace("-", "")
    return None if v == "" or v.lower() in ("0", "nan", "unknown") else v


def author_of(api_author):
    if api_author is None or api_author == "" or api_author.lower() in ("nan", "unknown", "unknown author"):
        return None
    return api_author


def cascade(misses: dict, replies: pd.DataFrame) -> dict:
    rep = first_replies(replies, ["query"])
    out = {}
    for k, (isbn, author) in misses.items():
        sent, statuses, body = 0, [], None
        if isbn is not None:
            sent += 1
            r = rep.get(("isbn:" + isbn,))
            statuses.append(r.status if r is not None else "error")
            if r is not None and r.status == "ok" and items_hit(r.body):
                out[k] = (sent, "hit", r.body)
                continue
        q = "intitle:" + k + ("+inauthor:" + author if author is not None else "")
        sent += 1
        r = rep.get((q,))
        statuses.append(r.status if r is not None else "error")
        if r is not None and r.status == "ok" and items_hit(r.body):
            out[k] = (sent, "hit", r.body)
        elif all(s == "ok" for s in statuses):
            out[k] = (sent, "miss", None)
        else:
            out[k] = (sent, "error", None)
    return out
