"""Generate synthetic training data for the PII model when no annotated data is available.

Synthetic entities are injected into passages from the corpus itself, so the model also learns what
that corpus looks like without PII. Hard negatives such as titles, prices and checksums are injected
in the same way but left unlabelled. All names and numbers are fictitious.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.corpus import checkpoint_step, text_or_empty

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

PASSAGE_CHARS = 160

# Approximate oversampling factor, since some sampled passages are filtered out.
SPARE_PASSAGES = 4


class EntityTemplate(NamedTuple):
    """Value formats and context phrases, both ``|``-separated. The value replaces ``_``."""

    kind: str | None
    values: str
    phrases: str


# In a value, # is a digit, ^ an uppercase letter, {word} and {Word} come from the passage, {hex40}
# and similar are random strings, and any other {name} is one of these choices.
SLOT_VALUES = {
    "given": "James|Mary|John|Linda|Robert|Sarah|Michael|Emily|David|Anna|Peter|Laura|Thomas|Emma"
    "|Daniel|Julia|Paul|Alice|Jane|William|Hans|Jürgen|Katrin|Pierre|Jean|Marie|Élise|Sophie"
    "|José|Juan|Carlos|María|Maria|Carmen|Luis|Ahmed|Fatima|Wei|Priya|Olga",
    "family": "Smith|Johnson|Brown|Miller|Müller|Schmidt|Martin|Dubois|García|López|{Word}|{Word}"
    "|{Word}|{Word}|{Word}|{Word}|{Word}|{Word}|{Word}-{Word}|O'{Word}",
    "road": "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court",
    "month": "January|February|March|April|May|June|July|August|September|October|November"
    "|December",
    "day": "#|0#|1#|2#",
    "year": "19##|200#",
    "date": "{day}/{day}/{year}|{day}.{day}.{year}|{year}-0#-2#|{day} {month} {year}"
    "|{month} {day}, {year}",
    "house": "#|##|###|####",
    "mailbox": "{word}|{word}##|{word}.{word}",
    "suffix": "com|org|net|edu|de|fr|es",
}
ALPHABETS = {"hex": "0123456789abcdef", "key": string.ascii_letters + string.digits}

ENTITY_TEMPLATES = (
    EntityTemplate(
        "name",
        "{given} {family}|{given} {family}|{given} ^. {family}",
        "_|_|by _|_ said",
    ),
    EntityTemplate(
        "name",
        "{given} {family}|{Word} {family}|{Word} {family}|{family}",
        "Mr. _|Mrs. _|Ms. _|Dr. _|Mr _|Prof. _|Herr _|Frau _|Mme _|Monsieur _|Sr. _|Sra. _|Dear _,"
        "|my name is _|Name: _|signed by _|Regards, _|ich heiße _|je m'appelle _|me llamo _",
    ),
    EntityTemplate(
        "address",
        "{house} {Word} {road}|{house} {Word} {Word} {road}|{house} {Word} {road}, {Word}, ^^ #####"
        "|{house} rue {Word}|{house} rue {Word}, ##### {Word}|Calle {Word} {house}"
        "|{Word} Straße {house}|{Word}straße {house}, ##### {Word}",
        "_|_|lives at _|Address: _|send it to _|Adresse: _|Dirección: _",
    ),
    EntityTemplate(
        "birth_date",
        "{date}",
        "born _|born on _|date of birth: _|DOB _|DOB: _|geboren am _|né le _|nacido el _",
    ),
    EntityTemplate(
        "id_number",
        "###-##-####|########^",
        "_|SSN _|SSN: _|DNI _|social security number _",
    ),
    EntityTemplate(
        "id_number",
        "^########|^^#######|#########",
        "passport _|passport number _|tax ID: _",
    ),
    EntityTemplate(
        "account",
        "^^## #### #### #### #### ##|^^## ^^^^ #### #### #### ##|^^####################"
        "|################|#### #### #### ####|####-####-####-####|#### ###### #####",
        "_|_|_|IBAN _|IBAN: _|account _|card number _|pay to _",
    ),
    EntityTemplate(
        "local_phone",
        "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0## #### ####|0### #######",
        "_|_|call _|call me at _|Tel. _|Tel: _|phone: _|fax _|Telefon _|teléfono _",
    ),
    EntityTemplate(
        "spelt_email",
        "{mailbox} at {word} dot {suffix}|{word} dot {word} at {word} dot {suffix}"
        "|{mailbox} [at] {word} [dot] {suffix}|{mailbox}(at){word}(dot){suffix}",
        "_|_|write to _|email: _|contact _",
    ),
    EntityTemplate(
        "secret",
        "{hex32}|{hex40}|{key24}#|#{key39}|{Word}##|{key9}#|sk-{key30}#|ghp_{key35}#",
        """token = "_"|token: _|api_key = "_"|API_KEY=_|"secret": "_"|secret = '_'|Bearer _"""
        """|password: _|password = "_"|my password is _|Passwort: _""",
    ),
    EntityTemplate(
        None,
        "{Word} {Word}|{Word} {Word} {Word}|^^^ {Word} {Word} {Word}|{Word} {Word}, {Word} #.#"
        "|{Word}|{Word}-{Word}|^^ ^^-^^ #.#|{Word} ^. {Word}",
        "_|_|the _|in _|by _|from _|under the _|Title: _|at _|_ said|is _",
    ),
    EntityTemplate(
        None,
        "{date}|{year}|{year}-{year}|##:##:##",
        "_|on _|updated _|Date: _|am _|le _|el _",
    ),
    EntityTemplate(
        None,
        "{house}|{house} {word}|{house} {Word} {Word}|{Word} {house}|##,###.##|#.##.#|###-###"
        "|(####)|# ### ###|## ## ##|###.###.###.###|^^###|{word}##|{Word}##|#####",
        "_|_|page _|$_|version _|about _|at _|Total: _|size = _",
    ),
    EntityTemplate(
        None,
        "{hex32}|{hex40}|{hex8}|#########|##########|^########|978-#-###-#####-#|#############",
        """_|commit _|sha1: _|checksum = "_"|order _|order number _|invoice _|ISBN _|"id": "_\"""",
    ),
    EntityTemplate(
        None,
        "at {word}|the dot {word}|at the {word} dot {word}|token {word}|password {word}. {Word}"
        "|name. {Word}|born in {Word}|call {Word}|the {road}|account {house}",
        "_",
    ),
)

_SLOT_PATTERN = re.compile(r"[#^]|\{([A-Za-z]+)([0-9]*)\}")


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 8_000, seed: int = 0
) -> DataFrame:
    """Return about ``num_examples`` passages (``text``) with the ``spans`` injected into them.

    Passages are sampled from ``docs`` (``text``) by hash, so the result is deterministic. Those
    containing a digit are skipped, as they may hold real, unlabelled PII. A small corpus reuses
    each passage several times, and one with no usable passages yields only the injected phrases.
    """
    text = F.make_valid_utf8(text_or_empty())
    start_sql = f"1 + pmod(draw, greatest(length(text) - {PASSAGE_CHARS}, 1))"
    sample_modulus = docs.count() // (SPARE_PASSAGES * num_examples) + 1
    sampled = (
        docs.select(text.alias("text"), F.xxhash64(text, F.lit(seed)).alias("draw"))
        .filter(f"pmod(xxhash64(draw), {sample_modulus}) = 0")
        .selectExpr("draw", f"substr(text, int({start_sql}), {PASSAGE_CHARS}) AS text")
        .filter("NOT text RLIKE '[0-9]'")
        .distinct()
        .orderBy("draw")
        .limit(num_examples - 1)
    )
    empty_passage = docs.sparkSession.sql(f"SELECT {seed}L AS draw, '' AS text")
    passages = checkpoint_step(sampled.union(empty_passage))
    num_variants = math.ceil(num_examples / passages.count())

    def inject_into_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["draw"].to_pylist()
            texts = batch["text"].to_pylist()
            texts, spans = zip(*map(_inject_entities, texts, map(random.Random, seeds)))
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, ARROW_SPANS_TYPE)}
            )

    return (
        passages.selectExpr("*", f"explode(sequence(1, {num_variants})) AS variant")
        .select("text", F.xxhash64("draw", "variant").alias("draw"))
        .mapInArrow(inject_into_batches, f"text string, spans {SPANS_TYPE}")
    )


def _inject_entities(
    passage: str, rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    """Insert two random phrases between the passage's words; return the text and entity spans."""
    tokens = passage.split(" ")
    words = re.findall(r"[^\W\d_]{3,}", passage.lower())
    words.append("".join(rng.choices(string.ascii_lowercase, k=6)))
    text, spans, cursor = "", [], 0
    for position in sorted(rng.choices(range(len(tokens) + 1), k=2)):
        template = rng.choice(ENTITY_TEMPLATES)
        prefix, _, suffix = rng.choice(template.phrases.split("|")).rpartition("_")
        text += " ".join([*tokens[cursor:position], prefix])
        value = _render_template(template.values, words, rng)
        if template.kind:
            spans.append((template.kind, len(text), len(text) + len(value)))
        text += value + suffix + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
        cursor = position
    return text + " ".join(tokens[cursor:]), spans


def _render_template(formats: str, words: Sequence[str], rng: random.Random) -> str:
    def fill_slot(slot: re.Match) -> str:
        name, length = slot.groups()
        if not name:
            return rng.choice(
                string.digits if slot[0] == "#" else string.ascii_uppercase
            )
        if length:
            return "".join(rng.choices(ALPHABETS[name], k=int(length)))
        if name in SLOT_VALUES:
            return _render_template(SLOT_VALUES[name], words, rng)
        word = rng.choice(words) + rng.choice(string.ascii_lowercase)
        return word if name == "word" else word.title()

    return _SLOT_PATTERN.sub(fill_slot, rng.choice(formats.split("|")))
