"""Synthetic labelled sentences for bootstrapping the PII model when no annotated data is available.

Each sentence embeds one random value in a PII, non-PII or neutral context. In a neutral context, only values with an
unambiguous format are labelled as PII.
"""

import random
import re
from collections.abc import Iterator

from tallyforge.llm.pii_candidates import iban_remainder, passes_luhn

# Context keywords for each PII kind, followed by the keywords and units that indicate a non-PII number.
PII_KEYWORDS = {
    "mailbox": ("email", "e-mail", "mail", "contact", "write to", "reach"),
    "netaddress": ("ip", "ipv6", "address", "client", "login from"),
    "payment": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "tarjeta",
        "carte",
        "karte",
    ),
    "telephone": (
        "phone",
        "telephone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "dial",
        "whatsapp",
        "telefon",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "transfer to", "konto", "compte", "cuenta"),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "street": ("lives at", "live at", "address", "ship to", "home", "resides"),
}
NON_PII_KEYWORDS = tuple(
    """order invoice isbn tracking serial version build sku ticket timestamp total price part model ref issue published
    updated population checksum barcode""".split()
)
UNITS = ("eur", "usd", "km", "kg", "ms", "bytes", "people", "units", "points")

# Template placeholders: # is a digit, N a digit from 1 to 9, % a hex digit, ~ a word and ^ a capitalized word.
_UNAMBIGUOUS_TEMPLATES = {
    "mailbox": (
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~ @ ~.com",
        "~{at}~{dot}de",
        "~ AT ~ DOT org",
    ),
    "netaddress": (
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "2001:db8::%%%%:%%%",
        "2001:db8:%%%%::%",
        "fe80::%%%%:%%%%",
    ),
    "payment": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "telephone": (
        "(###) ###-####",
        "N##-###-####",
        "N##.###.####",
        "0N ## ## ## ##",
        "0N# #### ####",
    ),
    "ssn": ("N##-N#-N###",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00BANK##############",
        "ES00 #### #### #### #### ####",
    ),
    "birthdate": (),
    "street": (
        "N# ^ Street",
        "N### ^ ^ Ave",
        "N ^ Road",
        "N## ^ Drive",
        "N# ^ ^ Boulevard",
    ),
}
_AMBIGUOUS_TEMPLATES = {
    "mailbox": ("~ at ~.com",),
    "payment": ("4############", "3##############", "6##################"),
    "telephone": (
        "N#########",
        "N##-####",
        "0N## #######",
        "N## ### ###",
        "0##########",
        "1-N##-###-####",
    ),
    "ssn": ("N########", "N## ## ####"),
    "birthdate": (
        "1#/0N/19##",
        "19##-0N-2N",
        "20##-0N-1#",
        "N March 19##",
        "July 1#, 20##",
        "2N.0N.19##",
    ),
}
# Times, MAC addresses, ISBNs, timestamps, amounts, years, versions and codes.
_NON_PII_TEMPLATES = (
    "1#:N#:N#|%%:%%:%%:%%:%%:%%|978-#-###-#####-#|978##########|17###########|N ### ### ###|N######|N.#######|"
    "N####.##|19##-20##|N#.N#.####|3##.N##.N##.N#|N# N# N# N# N#|AB##CDEF####"
).split("|")
_FILLER_WORDS = (
    "the and please we it for today note thanks then is was here der la que".split()
)
_CONNECTORS = (" ", " ", ": ", " is ", " number ", " no. ", " me on ")


def _generate_value(rng: random.Random, kind: str | None, template: str) -> str:
    def generate_word() -> str:
        return "".join(
            rng.choice("bdklmnrst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    alphabets = {"#": "0123456789", "N": "123456789", "%": "0123456789abcdef"}
    value = re.sub(
        "[#%]|(?<![A-Z])N", lambda match: rng.choice(alphabets[match[0]]), template
    )
    value = re.sub(
        "[~^]",
        lambda match: (
            generate_word() if match[0] == "~" else generate_word().capitalize()
        ),
        value,
    )
    # Leave some card numbers with an invalid check digit, since a mistyped number can still identify its owner.
    if kind == "payment" and rng.random() < 0.6:
        return next(
            card_number
            for digit in "0123456789"
            if passes_luhn(re.sub(r"\D", "", card_number := value[:-1] + digit))
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        if kind == "iban"
        else value
    )


def generate_labelled_sentences(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[dict]]]:
    """Yield synthetic (text, spans) examples, where each PII span has a `kind`, `start` and `end`."""
    rng = random.Random(seed)

    def generate_filler() -> str:
        return " ".join(rng.choices(_FILLER_WORDS, k=rng.randint(0, 9)))

    for _ in range(count):
        kind = rng.choice([*PII_KEYWORDS, "payment", "telephone", None, None])
        template = rng.choice(
            _UNAMBIGUOUS_TEMPLATES[kind] + _AMBIGUOUS_TEMPLATES.get(kind, ())
            if kind
            else _NON_PII_TEMPLATES
        )
        is_pii = bool(kind) and template in _UNAMBIGUOUS_TEMPLATES[kind]
        keyword_prefix = ""
        unit = ""
        context_type = rng.choice(
            ("announced", "announced", "plain", "plain", "harmless", "measured")
        )
        if context_type == "announced" and kind:
            is_pii = True
            keyword_prefix = (
                rng.choice(("", "", "order by "))
                + rng.choice(PII_KEYWORDS[kind])
                + rng.choice(_CONNECTORS)
            )
        elif context_type == "harmless":
            is_pii = is_pii and kind not in ("payment", "telephone", "ssn")
            keyword_prefix = rng.choice(NON_PII_KEYWORDS) + rng.choice(_CONNECTORS)
        elif context_type == "measured" and kind in (
            None,
            "payment",
            "telephone",
            "ssn",
        ):
            is_pii, unit = False, f" {rng.choice(UNITS)}"
        before = f"{generate_filler()} {keyword_prefix}".lstrip()
        value = _generate_value(rng, kind, template)
        spans = (
            [{"kind": kind, "start": len(before), "end": len(before) + len(value)}]
            if is_pii
            else []
        )
        yield f"{before}{value}{unit}{rng.choice((' ', ' ', '. ', ', '))}{generate_filler()}".rstrip(), spans
