"""Labelled training data for the PII tagger: synthetic PII injected into real passages.

The passages provide examples of ordinary corpus text. Negative examples show that capitalisation or
digits alone do not indicate PII, so a name without a cue is only detected via its other mentions.
"""

import random
import string
from collections.abc import Iterator

from seasonlake.llm.pii_patterns import Span

# Cue words that signal PII in English, German, French and Spanish, grouped by role.
CUES = {
    "title": "mr mrs ms dr prof herr frau monsieur madame mme señor señora sr sra".split(),
    "greeting": "dear lieber liebe estimado estimada sincerely regards".split(),
    "naming": "name nom nombre author autor auteur".split(),
    "being": "is ist est es".split(),
    "phone": "phone tel telephone telefon teléfono téléphone mobile fax call".split(),
    "at": ["at"],
    "dot": ["dot"],
}

_PERSON_TEMPLATES = (
    "{title}. {full}",
    "{title} {full}",
    "{title}. {last}",
    "{title} {last}",
    "{greeting} {first},",
    "{greeting} {full}",
    "{greeting}, {full}",
    "{greeting} {title}. {last},",
    "{naming}: {full}",
    "my name is {full}",
    "{user_first}.{user_last}@{host}",
    "{user_first}_{user_last}@{host}",
    *("{mailbox}", "{mailbox} {word}", "{mailbox} {word} {third}"),
)
_PHONE_TEMPLATES = (
    "{phone}: {number}",
    "{phone}. {number}",
    "{phone} {number}",
    "{number_with_area}",
)
_NON_PERSON_TEMPLATES = (
    *("{thing}", "{thing} {other}", "{thing} {other} {third}", "{thing} {other}."),
    *("{acronym} {thing}", "{thing}-{other}", "{thing}: {other}", "({thing} {figure})"),
    *(" ".join(["{thing}"] * 6), "{thing} | {other} | {third}"),
)
_NEGATIVE_TEMPLATES = (
    "{figure}",
    "{figure}",
    "{cue}",
    "{desk}@{host}",
    "{desk}.{serial}@{host}",
)
_PLACEHOLDER_LABELS = {
    **dict.fromkeys(("first", "last", "full", "user_first", "user_last"), "name"),
    "mailbox": "mailbox",
    **dict.fromkeys(("number", "number_with_area"), "telephone"),
}

# In these formats, # is a placeholder for any digit.
_AREA_CODE_FORMATS = ("(###) ###-####", "###-###-####")
_PHONE_FORMATS = (
    *_AREA_CODE_FORMATS,
    "0# ## ## ## ##",
    "0## #######",
    "### ### ###",
    "###.###.####",
)
_NUMBER_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#.#",
        "##.##",
        "#,###",
        "(####)",
        "####-####",
        "#.#.#",
        "[##]",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##:##",
        "9##.###.##.###",
        "#" * 12,
        "#" * 16,
        "(###)",
    ),
    *("## ## ##", "### ###", "#### #### #### ####"),
)


def inject_synthetic_pii(passage: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Return ``passage`` with synthetic phrases between its words, and the PII spans in UTF-8 bytes."""
    parts = [[(word, None)] for word in passage.split(" ")]
    for phrase in _generate_phrases(rng):
        suffix = rng.choice(("", "", "", ",", ".", f". {_word(rng).title()}", "\n"))
        # Oversample the start and end of the text so the CRF sees enough phrases there.
        position = rng.choices((0, len(parts), rng.randint(0, len(parts))), (1, 1, 18))[
            0
        ]
        parts.insert(position, [*phrase, (suffix, None)])

    text, spans = bytearray(), []
    for part in parts:
        for segment, label in part:
            if label:
                spans.append(Span(label, len(text), len(text) + len(segment.encode())))
            text += segment.encode()
        text += b"" if text.endswith(b"\n") else b" "
    return text.decode(), spans


def _generate_phrases(rng: random.Random) -> Iterator[list[tuple[str, str | None]]]:
    """Yield a person's introduction and further mentions, a phone number, and negative examples."""
    person = _generate_person(rng)
    introduction = rng.choice(_PERSON_TEMPLATES)
    introduced_names = [
        field for field in ("{first}", "{last}") if field in introduction
    ]
    mentions = rng.choices(
        introduced_names or ("{first}", "{last}", "{full}"), k=rng.randint(0, 4)
    )
    non_person_word = _word(rng)
    non_person = {
        "thing": non_person_word.title(),
        "other": _word(rng).title(),
        "desk": non_person_word,
    }
    repeated = [rng.choice(_NON_PERSON_TEMPLATES)] * rng.choice((1, 1, 2, 3, 12))
    negatives = [
        *repeated,
        rng.choice(_NON_PERSON_TEMPLATES),
        *rng.choices(_NEGATIVE_TEMPLATES, k=4),
    ]
    for template in (introduction, *mentions, rng.choice(_PHONE_TEMPLATES), *negatives):
        values = {**person, **non_person, **_generate_placeholder_values(rng)}
        yield [
            segment
            for literal, field, _, _ in string.Formatter().parse(template)
            for segment in (
                (literal, None),
                (values.get(field, ""), _PLACEHOLDER_LABELS.get(field)),
            )
        ]


def _generate_person(rng: random.Random) -> dict[str, str]:
    first, last, (left_bracket, right_bracket) = (
        _word(rng),
        _word(rng),
        rng.choice(("[]", "()")),
    )
    padding = rng.choice(("", " "))
    at, dot = (
        f"{padding}{left_bracket}{word}{right_bracket}{padding}"
        for word in ("at", "dot")
    )
    return {
        "first": first.title(),
        "last": last.title(),
        "full": f"{first} {last}".title(),
        "user_first": first,
        "user_last": last,
        "mailbox": f"{first}.{last}{at}{_word(rng)}{rng.choice((dot, '.'))}{_word(rng, 2, 3)}",
    }


def _generate_placeholder_values(rng: random.Random) -> dict[str, str]:
    return {
        **{role: rng.choice(words).title() for role, words in CUES.items()},
        "phone": rng.choice((str.title, str.lower))(rng.choice(CUES["phone"])),
        "cue": f"{rng.choice(rng.choice([*CUES.values()]))} {_word(rng)}",
        "word": _word(rng),
        "third": _word(rng).title(),
        "acronym": _word(rng, 2, 5).upper(),
        "host": f"{_word(rng)}{rng.choice(('', '7', '.example'))}.{_word(rng, 2, 3)}",
        "serial": _generate_number(rng, ("#", "##")),
        "number": _generate_number(rng, _PHONE_FORMATS),
        "number_with_area": _generate_number(rng, _AREA_CODE_FORMATS),
        "figure": _generate_number(rng, _NUMBER_FORMATS),
    }


def _word(rng: random.Random, min_length: int = 3, max_length: int = 11) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(min_length, max_length))
    )


def _generate_number(rng: random.Random, formats: tuple[str, ...]) -> str:
    return "".join(
        rng.choice(string.digits) if c == "#" else c for c in rng.choice(formats)
    )
