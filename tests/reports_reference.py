"""Plain-Python statement of the report rules, to check the Spark jobs against."""

from __future__ import annotations

import re
from datetime import datetime

LINE_LABELS = [
    ("report_number", "Report Number"), ("date_text", "Date & Time"), ("officer", "Reporting Officer"),
    ("address", "Incident Location"), ("district", "Police District"), ("resolution", "Resolution"),
]

DATE_SHAPES = [
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", "%Y-%m-%d %H:%M"),
    (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%m/%d/%Y %H:%M"),
]


def decode(content: bytes) -> tuple[str | None, str | None]:
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None, "bad utf-8"
    return "".join(p + "\n" for p in text.split("\f")), None


def _parse_date(value):
    if value is None:
        return None
    for shape, fmt in DATE_SHAPES:
        if re.fullmatch(shape, value, flags=re.ASCII):
            try:
                return datetime.strptime(value, fmt)
            except ValueError:
                return None
    return None


def _number(s: str):
    try:
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
            return None
        return float(s)
    except ValueError:
        return None


def extract(text: str | None, error: str | None) -> dict:
    out = {k: None for k, _ in LINE_LABELS}
    out.update(ts=None, latitude=None, longitude=None, description=None, day_of_week=None)
    if text is None:
        out["error"] = error or "no text"
        return out
    found = False
    for key, label in LINE_LABELS:
        m = re.search(re.escape(label) + r":?\s*(.+?)\n", text)
        if m:
            found = True
            out[key] = m.group(1).strip() or None
    m = re.search(r"Detailed Description:?\s*(.+?)\n(?:Police District|Resolution|Suspect Description)", text, re.DOTALL)
    if m:
        found = True
        out["description"] = m.group(1).strip() or None
    bad = False
    m = re.search(r"Coordinates:?\s*\((.+?),\s*(.+?)\)", text)
    if m:
        found = True
        a, b = _number(m.group(1).strip()), _number(m.group(2).strip())
        if a is None or b is None:
            bad = True
        else:
            out["latitude"], out["longitude"] = a, b
    out["ts"] = _parse_date(out["date_text"])
    out["day_of_week"] = out["ts"].strftime("%A") if out["ts"] else None
    out["error"] = "set" if (not found or bad) else None
    return out
