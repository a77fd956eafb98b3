"""Synthetic training data for the PII tagger, for use when no labelled dataset is available.

All values are randomly generated from the templates below; none is taken from a real person.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Placeholders: # is a digit, B a number up to 255, X a hexadecimal digit, W a word and D a top-level domain.
FORMATS = {
    "email": (
        "W@W.D",
        "W.W@W.D",
        "W.##@W#.W.D",
        "W_W@W.W.D",
        "W+W@W-W.D",
        "W###@W.D",
        "W@W.W",
        "W.W@W.W.W",
        "W at W dot D",
        "W dot W at W dot D",
        "W [at] W [dot] D",
        "W(at)W(dot)D",
        "W[at]W.D",
        "W.W (at) W.D",
        "W @ W.D",
    ),
    "ip": (
        "B.B.B.B",
        "10.B.B.B",
        "192.168.#.B",
        "XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX",
        "2001:db8::XXX#",
        "2001:db8:XXX#::XXX#:XX#",
        "fe80::XXX#:XXX#:XXX#:XXX#",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "4###############",
        "5###############",
        "3### ###### #####",
        "3###-######-#####",
        "3##############",
    ),
    "phone": (
        "+# (###) ###-####",
        "+# ### ### ####",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+## (0)## #######",
        "+###########",
        "+## # ## ## ## ##",
        "0# ## ## ## ##",
        "0## #### ####",
        "0#### ######",
        "0###/#######",
        "### ### ####",
    ),
}

# Templates for values that resemble PII but are not.
HARD_NEGATIVES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "#.#",
    "#.#.",
    "version #.",
    "#.##.#",
    "version #.#.#.####",
    "v#.#.#",
    "##.##",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "####-####",
    "##-##",
    "###-###",
    "##:##",
    "##:##:##",
    "(####)",
    "[##]",
    "####-##-## ##:##:##",
    "$#,###.##",
    "#,###,###",
    "# ### ###",
    "##%",
    "+#.#",
    "+##",
    "-###",
    "#.########",
    "isbn ###-#-##-######-#",
    "isbn #############",
    "doi ##.####/W.####",
    "order ########",
    "invoice ####-######",
    "id ##########",
    "timestamp #############",
    "########",
    "##########",
    "#, #, ##, ##",
    "W = ###",
    "W_W(#)",
    "@W",
    "XXXXXXX#",
    "X#" * 16,
    f'W = "{"X#" * 20}"',
    "XXXXXXX#-XXX#-XXX#-XXX#-XXXXXXXXXXX#",
    "#" * 24,
    "https://W.W.D/W/###",
    "W.D",
    "W.W",
    "at W.D",
    "at ##",
    "W @ ##",
    "W@@@",
    "W::W",
    "W W-W #.#.",
)

# Phrases that may directly precede a value of each kind.
CONTEXT_PREFIXES = {
    "email": ("email:", "write to", "contact us at", "E-Mail", "mailto:"),
    "ip": ("IP", "host", "server", "client:", "from", "address"),
    "card": ("card", "card number:", "Visa", "paid with", "Karte"),
    "phone": ("phone:", "call", "Tel.", "fax", "mobile", "reach me at"),
}

_FILLER_WORDS = "the of and at at in to a is for near report market garden quickly call card server version net dot été größe"
_NAMES = "anna bo li mail office post sales sam example river"
_DOMAINS = ("com", "org", "net", "edu")
_ENDINGS = ("",) * 24 + (
    ".",
    ".",
    ".",
    ",",
    ",",
    ".\n",
    ".\n",
    "\n",
    ":",
    "?",
    ";",
    " -",
    "'s",
)
_NOISE = ("!!", "***", "%%%", " |", "...", "@@", "+++", "--", "_", " /")
_BRACKETS = ("{}",) * 12 + ("({})", "<{}>", '"{}"', "“{}”")


def generate_examples(
    spark: SparkSession, rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate sentences (``text``) labelled with their PII ``spans`` (``kind``, ``start``, ``end``)."""
    rng = random.Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_sentence(rng) for _ in range(rows)], schema)
    )


def _generate_sentence(rng: random.Random) -> dict[str, object]:
    noise = rng.choice(_NOISE) if rng.random() < 0.2 else ""
    is_uppercase = rng.random() < 0.1
    text, spans, kind = "", [], None
    for _ in range(rng.randint(1, 14)):
        # PII often appears in lists, so make it more likely directly after another PII value.
        kind, sample = None, rng.random() ** (2 if kind else 1)
        if sample < 0.14:
            kind = rng.choice(list(FORMATS))
            text += (
                f"{rng.choice(CONTEXT_PREFIXES[kind])} " if rng.random() < 0.3 else ""
            )
            value = _fill_template(rng.choice(FORMATS[kind]), rng)
        elif sample < 0.28:
            value = _fill_template(rng.choice(HARD_NEGATIVES), rng)
        else:
            value = rng.choice(_FILLER_WORDS.split())
            value = value.capitalize() if rng.random() < 0.2 else value
        value = value.upper() if is_uppercase else value
        opening, closing = rng.choice(_BRACKETS if sample < 0.4 else ("{}",)).split(
            "{}"
        )
        if kind:
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + opening),
                    "end": len(text + opening + value),
                }
            )
        text += opening + value + closing + rng.choice(_ENDINGS)
        text += "" if text.endswith("\n") else f"{noise} "
    return {"text": text.rstrip(" "), "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    choices = {
        "#": string.digits,
        "B": range(256),
        "X": "0123456789abcdef",
        "W": _NAMES.split(),
        "D": _DOMAINS,
    }
    return "".join(str(rng.choice(choices.get(char, char))) for char in template)
