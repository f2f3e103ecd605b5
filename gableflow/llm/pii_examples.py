"""Synthetic annotated lines for training the span tagger. All values are randomly generated.

Real PII cannot be shipped or shared, so synthetic values in common formats are mixed with filler words and
similar-looking non-PII numbers (hard negatives).
"""

from __future__ import annotations

import random
import string

Span = tuple[str, int, int]  # kind, start, exclusive end
Example = tuple[str, list[Span]]

# Template placeholders: # is a digit, % a number up to 255, ~ a word, ^ an uppercase letter, & four hex digits,
# ` a domain suffix and ? eight mixed-case letters.
_FORMATS = {
    "email": [
        *[
            "~@~.`",
            "~.~@~.`",
            "~##@~.~.`",
            "~.%@~#.~.`",
            "~_~@~-~.`",
            "~+~@~.`",
            "~ [at] ~ [dot] `",
            "~(at)~.`",
        ],
        *[
            "~ at ~ dot `",
            "~ AT ~ DOT `",
            "~ dot ~ at ~ dot `",
            "~.~ at ~ dot `",
            "~.~ at ~.`",
        ],
    ],
    "ip": ["%.%.%.%", "%.%.%.%", "10.%.%.%", "2001:&:&:&:&:&:&:&", "fe80::&:&:&:&"],
    "phone": [
        *[
            "+1 (###) ###-####",
            "+## ## #### ####",
            "+## ### #######",
            "+###########",
            "+1-###-###-####",
        ],
        *[
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
        ],
    ],
    "card": [
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^## #### #### #### #### ####",
        "^^####################",
    ],
    "secret": [
        "&&&&#f",
        "#&&&&&&&&&abc",
        "~####",
        "^^^^#^^##^^^#^^^^##^",
        "sk_&^&^#&^&",
        "~~",
        "^~~",
        "???",
    ],
}
_NON_PII_FORMATS = [
    *[
        "#",
        "%",
        "####",
        "#####",
        "#.#",
        "%.##",
        "#.#.%",
        "%,###",
        "%,###,###",
        "% ### ###",
        "$%.##",
        "%-%",
        "(####)",
    ],
    *[
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-####",
        "978-#-###-#####-#",
        "%.######",
    ],
    *[
        "#########",
        "#############",
        "#### #### ####",
        "% % % % %",
        "3##.%.9##.%",
        "%.%.%.%.%",
        "v#.#",
        "^^-####",
    ],
    *[
        "&&&&&&&&&&",
        "&&",
        "&&-&-&-&-&&&",
        "~#",
        "^#",
        "%th",
        "@~",
        "~ @ %",
        "~=%",
        "~=&&&",
        "version #.#",
        "key %",
    ],
    *[
        "~ at ~",
        "~ at ~ ~",
        "~ dot ~",
        "~=~",
        "~: ~",
        "key ~",
        "key: ~",
        "pass ~",
        "secret ~",
        "token ~",
        "bearer ~",
    ],
    *["password ~", "password, ~", "password. ^~", "secret. ^~", "key. ^~", "~ at ~.`"],
    *["~ at ~ ~ dot ~", "~ at ~ ~ ~ dot ~ ~", "~ at the dot ~", "~ ~ dot at ~ ~"],
]
_PREFIXES = {
    "email": ["", "", "", "mailto:", "<", "Email: "],
    "ip": ["", "", "", "host ", "http://"],
    "phone": ["", "", "", "Tel. ", "call ", "Phone: "],
    "card": ["", "", "card "],
    "ssn": ["", "SSN: "],
    "iban": ["", "IBAN "],
    "secret": [
        "password=",
        "password: ",
        'token = "',
        "api_key=",
        "secret: '",
        "Bearer ",
        "pwd = ",
        'API_KEY="',
    ],
}
_SUFFIXES = [
    "",
    "",
    "",
    "",
    "",
    "",
    ".",
    ".",
    ",",
    ";",
    "!",
    "?!",
    ")",
    '"',
    "**",
    " |",
    " -",
]


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _generate_example(rng: random.Random) -> Example:
    line, spans = "", []
    for category in rng.choices(
        ["word", "entity", "harmless", "long number"],
        [12, 6, 6, 1],
        k=rng.randint(2, 7),
    ):
        if category == "entity":
            kind = rng.choices(
                list(_FORMATS), [len(formats) for formats in _FORMATS.values()]
            )[0]
            line += rng.choice(_PREFIXES[kind])
            value = (
                _generate_card_number(rng, valid=True)
                if kind == "card"
                else _fill_template(rng.choice(_FORMATS[kind]), rng)
            )
            if (
                line.endswith("Bearer ") and value.isalpha()
            ):  # A plain word after "bearer" is prose, not a credential.
                value = _fill_template("???", rng)
            spans.append((kind, len(line), len(line) + len(value)))
        elif category == "long number":
            value = _generate_card_number(rng, valid=False)
        else:
            value = _fill_template(
                "~" if category == "word" else rng.choice(_NON_PII_FORMATS), rng
            )
        line += f"{value}{rng.choice(_SUFFIXES)} "
    return line, spans


def _generate_card_number(rng: random.Random, valid: bool) -> str:
    prefix = _fill_template(rng.choice(_FORMATS["card"]), rng)[:-1]
    digits = "".join(filter(str.isdigit, prefix))
    return prefix + rng.choice(
        [digit for digit in string.digits if passes_luhn(digits + digit) == valid]
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "~": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "?": lambda: "".join(rng.choices(string.ascii_letters, k=8)),
        "&": lambda: f"{rng.getrandbits(16):04x}",
        "`": lambda: rng.choice(["com", "org", "net", "de", "fr", "es", "co.uk"]),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
