"""Reference implementation of payload parsing, using Python's built-in JSON parser."""

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class RawJsonFloat:
    """The original text of a JSON number with a fraction or an exponent."""

    text: str


def parse_json_object(payload: bytes | str | None) -> dict | None:
    """Parse a payload as a single JSON object, returning None for anything else."""

    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    try:
        text = payload.decode() if isinstance(payload, bytes) else payload
        value = json.loads(
            text, parse_constant=reject_constant, parse_float=RawJsonFloat
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def as_text(value) -> str | None:
    """Return strings and None unchanged, and serialize other values as compact JSON."""
    return value if value is None or isinstance(value, str) else _to_compact_json(value)


def _to_compact_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(v)}"
                for key, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return (
        value.text
        if isinstance(value, RawJsonFloat)
        else json.dumps(value, ensure_ascii=False)
    )
