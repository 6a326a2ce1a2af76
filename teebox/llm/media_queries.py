"""Whether CSS media queries hold for a desktop screen."""

from __future__ import annotations

import operator
import re

#: What the screen answers; lengths in pixels.
SCREEN = {"width": 1920, "height": 1080, "device-width": 1920, "device-height": 1080, "orientation": "landscape", "color": 8,
          "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine", "scripting": "enabled",
          "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference"}
_PIXELS = {"": 1, "px": 1, "em": 16, "rem": 16, "pt": 4 / 3, "pc": 16, "in": 96, "cm": 96 / 2.54, "mm": 96 / 25.4}
_COMPARE = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge, "=": operator.eq}
#: Truth as a number: what is not known lies between false and true.
_FALSE, _UNKNOWN, _TRUE = 0.0, 0.5, 1.0
_TRUTH = {"0.0": _FALSE, "0.5": _UNKNOWN, "1.0": _TRUE, "all": _TRUE, "screen": _TRUE}


def _value(text: str) -> float | str:
    number = re.fullmatch(r"(\d+\.?\d*|\.\d+)([a-z]*)", text)
    if number and number[2] in _PIXELS:
        return float(number[1]) * _PIXELS[number[2]]
    return SCREEN.get(text, text)


def _feature(text: str) -> float:
    """Truth of "min-width: 600px", "400px <= width < 900px" or "hover"."""
    name, colon, value = (part.strip() for part in text.partition(":"))
    if colon:
        sign = {"min-": ">=", "max-": "<="}.get(name[:4], "=")
        parts = [name if sign == "=" else name[4:], sign, value]
    else:
        parts = [part.strip() for part in re.split(r"([<>]=?|=)", text)]
    if not SCREEN.keys() & set(parts[::2]):
        return _UNKNOWN
    values = [_value(part) for part in parts[::2]]
    if len({isinstance(v, str) for v in values}) > 1:
        return _UNKNOWN
    return float(all(_COMPARE[sign](a, b) for a, sign, b in zip(values, parts[1::2], values[1:])))


def _combined(words: list[str]) -> float:
    """Truth of words like "not screen and 1.0"; a leading "not" is about all of them, a later one about the next."""
    values, turned = [], False
    for word in words[words[:1] == ["not"]:]:
        if word == "not":
            turned = True
        elif word not in ("and", "or", "only"):
            truth = _TRUTH.get(word, _FALSE)
            values.append(1 - truth if turned else truth)
            turned = False
    truth = (max if "or" in words else min)(values, default=_TRUE)
    return 1 - truth if words[:1] == ["not"] else truth


def on_screen(queries: str) -> bool:
    """Whether one of the comma-separated queries holds; one that asks for something unknown doesn't."""
    for query in queries.lower().split(","):
        while inner := re.search(r"\(([^()]*)\)", query):
            words = inner[1].split()
            known = words and all(w in ("0.0", "0.5", "1.0", "and", "or", "not") for w in words)
            query = f"{query[:inner.start()]} {_combined(words) if known else _feature(inner[1])} {query[inner.end():]}"
        if _combined(query.split()) == _TRUE:
            return True
    return False
