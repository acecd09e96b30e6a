"""Generate training examples for unannotated corpora by injecting synthetic PII into corpus passages.

Each example introduces a few synthetic values with a context cue and repeats them without one.
Similar-looking values with a non-PII cue, or no cue, are left unlabelled as hard negatives, as are
roles such as "Customer", which follow the same cues as names. Some names have no cue and can only
be identified by a common given name before the surname or by a matching email address.
"""

import random
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from quadrille.llm.pii_patterns import Span, find_pattern_spans

# Suffixes of secret variable names, and the syntaxes used to assign their values.
SECRET_NAMES = ("token", "secret", "password", "passwd", "key")
_ASSIGNMENT_TEMPLATES = (
    ' = "{}"',
    " = '{}'",
    " = {}",
    ": {}",
    ': "{}"',
    "={}",
    '="{}"',
)
# Context cues that introduce PII in English, German, French and Spanish.
_PII_TEMPLATES = {
    "name": (
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "Mr {}",
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "Author: {}",
        "written by {}",
        "signed by {}",
        "Sincerely, {}",
        "Regards, {}",
        "Herr {}",
        "Frau {}",
        "ich heiße {}",
        "Monsieur {}",
        "Madame {}",
        "je m'appelle {}",
        "Señor {}",
        "Señora {}",
        "me llamo {}",
        "contact {}",
        "Patient {}",
        "patient {}",
        "Attn: {}",
        "colleague {}",
        "Thanks, {}",
        "Hello {},",
        "Hi {},",
    ),
    "user": (
        "username {}",
        "Username: {}",
        "login: {}",
        "Benutzername: {}",
        "pseudo: {}",
        "usuario: {}",
        *["@{}"] * 3,
    ),
    "phone": (
        "Phone: {}",
        "Tel. {}",
        "call {}",
        "mobile {}",
        "Telefon: {}",
        "téléphone {}",
        "teléfono {}",
    ),
    "card": (
        "card number {}",
        "credit card {}",
        "Visa {}",
        "Kreditkarte {}",
        "carte bancaire {}",
        "tarjeta {}",
    ),
    "secret": (
        *(
            name + assignment
            for suffix in SECRET_NAMES
            for name in (suffix, f"API_{suffix.upper()}")
            for assignment in _ASSIGNMENT_TEMPLATES
        ),
        *["Bearer {}", "Authorization: {}", "Passwort: {}", "contraseña: {}"] * 5,
    ),
}
# Hard negatives: contexts in which similar-looking values are not PII.
_NON_PII_TEMPLATES = {
    "name": (
        "{}",
        "{}",
        "{}",
        "in {}",
        "the {}",
        "is {}",
        "by {}",
        "city of {}",
        "Title: {}",
        "{} Ltd",
        "nach {}",
    ),
    "user": ("{}", "{}", "file {}", "variable: {}", "#{}"),
    "phone": ("{}", "{}", "order {}", "ISBN {}", "part number {}"),
    "card": ("{}", "{}", "serial number {}", "tracking {}"),
    "secret": tuple(
        key + assignment
        for key in ("commit", "sha256", "checksum", "id")
        for assignment in _ASSIGNMENT_TEMPLATES
    )
    + ("{}",) * 14,
}
# Greetings and titles from the PII templates that directly precede a name.
SALUTATIONS = (
    "dear hello hi mr mrs ms dr prof herr frau monsieur madame señor señora".split()
)
# Suffixes of places, organisations and other entities named after people.
NON_PERSON_SUFFIXES = """
    Airport Avenue Bridge Church College Company Foundation Hall Hospital Hotel Inc Institute Library Ltd Museum Prize
    Road School Square Station Street Theatre University
""".split()
# Common given names in English, German, French, Spanish and other languages.
GIVEN_NAMES = """
    Adam Ahmed Aisha Alan Albert Alejandro Alex Alexander Ali Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna
    Anthony Antonio Barbara Benjamin Brian Camille Carlos Carmen Carol Caroline Catherine Charles Charlotte Chloe
    Chris Christian Christine Christopher Claire Claudia Daniel David Deborah Diana Diego Dmitri Edward Elena
    Elizabeth Emily Emma Eric Eva Fatima Felix Fernando Francisco François Frank Gabriel George Giovanni Hannah Hans
    Harry Hassan Helen Henry Hiroshi Ibrahim Isabel Isabelle Ivan Jack Jacob Jacques James Jane Jason Javier Jean
    Jennifer Jessica Johannes John Jonathan Jorge José Joseph Joshua Juan Julia Julie Jürgen Karen Karl Kate Kevin
    Klaus Laura Linda Lisa Louis Lucas Lucía Lucy Luis Lukas Manuel Marco Margaret Maria María Marie Mark Marta
    Martin Mary Matthew Melissa Michael Michel Michelle Miguel Mohammed Monika Nancy Natalia Nathalie Nicholas
    Nicolas Nicole Olga Oliver Olivia Omar Pablo Patricia Patrick Paul Pedro Peter Philippe Pierre Priya Rachel Rahul
    Rebecca Richard Robert Ryan Sabine Samuel Sandra Sara Sarah Scott Simon Sofia Sophie Stefan Stephanie Stephen
    Steven Susan Thomas Timothy Ursula Victor Wei William Wolfgang Yuki
""".split()
# Common surname suffixes.
_SURNAME_SUFFIXES = (
    "son sen ez ski ska ova vic mann berg ley ard ini elli oto ura escu ian oux".split()
)
# Generic words that appear in place of a name but do not identify a person.
ROLES = """
    Admin Administrator All Anonymous Applicant Board Client Colleague Colleagues Committee Customer Customers
    Department Director Editor Everyone Friends Guests Hiring Madam Manager Member Members Officer Parents Partners
    President Reader Readers Sales Secretary Service Shareholders Sir Sirs Staff Students Subscriber Support Team
    Unknown Us User Users World
""".split()
# Formats that are PII regardless of context.
_UNAMBIGUOUS_FORMATS = (
    "{word}.##@{word}.example",
    "1##.##.#.1##",
    "+## (###) ###-####",
    "+# ### ### ####",
)
_VALUE_FORMATS = {
    "user": ("{word}##", "{word}_{word}", "{word}#"),
    "phone": (
        "###-###-####",
        "###.###.####",
        "(###) ###-####",
        "0### #######",
        "0#########",
    ),
    "card": ("################", "####-####-####-####", "#### #### #### ####"),
}
_PASSAGE_WORDS = 40
_NOISY_FRACTION = 0.1
_ROLE_FRACTION = 0.1
_NO_CUE_FRACTION = 0.4
# Alphabets and prefixes for generated keys and digests.
_KEY_ALPHABETS = (
    "0123456789abcdef",
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
)
_KEY_PREFIXES = ("", "", "", "sk-", "key_")
_KEY_CANDIDATE_RE = re.compile(r"(?=[A-Za-z]{0,15}[0-9])[A-Za-z0-9]{16}")


class Example(NamedTuple):
    """A training text annotated with all of its PII spans."""

    text: str
    spans: list[Span]


class _ExampleGenerator:
    """Generates synthetic values and passages from a single seeded RNG."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def _word(self) -> str:
        choice = self._random.choice
        return "".join(
            choice("bcdfghjklmnprstvwz") + choice("aeiouaeiouéö")
            for _ in range(self._random.randint(1, 4))
        )

    def _filled(self, template: str) -> str:
        return re.sub(
            "#",
            lambda _: str(self._random.randrange(10)),
            template.format(word=f"{self._word()}a"),
        )

    def _name(self, num_parts: int, is_personal: bool) -> list[str]:
        choice = self._random.choice
        suffixes = [choice("nrslaoethg") for _ in range(num_parts)]
        if self._random.random() < (0.4 if is_personal else 0.05):
            suffixes[-1] = choice(_SURNAME_SUFFIXES)
        return [f"{self._word()}{suffix}".title() for suffix in suffixes]

    def _mention(self, parts: list[str]) -> str:
        return self._random.choice(
            [*parts * 4, " ".join(parts), parts[-1].upper(), f"{parts[-1]}'s"]
        )

    def _value(self, kind: str, is_personal: bool) -> tuple[str, Callable[[], str]]:
        """Return a synthetic value and a function that generates further mentions of it."""
        choice = self._random.choice
        if kind == "name":
            parts = self._name(choice((1, 2, 2)), is_personal)
            if is_personal and self._random.random() < _NO_CUE_FRACTION / 2:
                parts[0] = choice(GIVEN_NAMES)
            return " ".join(parts), lambda: self._mention(parts)
        if kind == "secret":
            value = choice(_KEY_PREFIXES) + "".join(
                self._random.choices(choice(_KEY_ALPHABETS), k=choice((20, 32, 40, 64)))
            )
        else:
            value = self._filled(choice(_VALUE_FORMATS[kind]))
        return value, lambda: value

    def _uncued(self) -> list[tuple[str, str, str | None]]:
        """Generate insertions for a person identifiable only by given name or email, or for a hard negative."""
        choice, parts = self._random.choice, self._name(2, is_personal=True)
        variant = choice(("given", "given", "given", "mailbox", "namesake", "lone"))
        insertions = []
        if variant == "mailbox":
            parts = [part.translate(str.maketrans("éö", "eo")) for part in parts]
            insertions.append(
                (
                    "{}",
                    f"{choice((parts[0], parts[0][0]))}.{parts[1]}@mail.example".lower(),
                    None,
                )
            )
        else:
            parts[0] = choice(GIVEN_NAMES)
        if variant == "lone":
            return [("{}", parts[0], None)]
        if variant == "namesake":
            return [
                (
                    "{}",
                    " ".join([*parts[: choice((1, 2))], choice(NON_PERSON_SUFFIXES)]),
                    None,
                )
            ]
        mentions = [
            " ".join(parts),
            *(self._mention(parts[1:]) for _ in range(choice((0, 0, 1, 2)))),
        ]
        return insertions + [("{}", mention, "name") for mention in mentions]

    def _insertions(self) -> list[tuple[str, str, str | None]]:
        """Generate ``(template, value, kind)`` tuples to inject. ``kind`` is None for unlabelled values."""
        choice, insertions = self._random.choice, []
        for _ in range(choice((1, 2, 2))):
            kind = choice((*["name"] * 4, "user", "phone", "card", "secret"))
            is_personal = choice((True, False))
            (value, make_mention), label = self._value(kind, is_personal), (
                kind if is_personal else None
            )
            insertions.append(
                (
                    choice(
                        (_PII_TEMPLATES if is_personal else _NON_PII_TEMPLATES)[kind]
                    ),
                    value,
                    label,
                )
            )
            insertions += [
                ("{}", make_mention(), label) for _ in range(choice((0, 0, 1, 2, 3)))
            ]
        if self._random.random() < _ROLE_FRACTION:
            insertions.append(
                (
                    choice(_PII_TEMPLATES["name"]),
                    " ".join(self._random.sample(ROLES, choice((1, 1, 2)))),
                    None,
                )
            )
        if self._random.random() < _NO_CUE_FRACTION:
            insertions += self._uncued()
        heading = " ".join(
            self._word().title() for _ in range(self._random.randint(3, 20))
        )
        return insertions + [
            ("{}", choice((self._filled(choice(_UNAMBIGUOUS_FORMATS)), heading)), None)
        ] * choice((0, 1))

    def _prose(self) -> list[str]:
        words = []
        while len(words) < _PASSAGE_WORDS:
            sentence = " ".join(
                self._word() for _ in range(self._random.randint(2, 12))
            )
            words += f"{sentence.capitalize()}.".split()
        return words

    def _cluttered(self, word: str) -> str:
        """Add markup- or spam-like noise so the model does not treat odd formatting alone as PII."""
        noise = "".join(
            self._random.choices(
                string.punctuation + string.digits, k=self._random.randint(0, 4)
            )
        )
        noisy_word = (
            self._random.choice((word, word, word.title(), word.upper())) + noise
        )
        return " ".join([noisy_word] * self._random.choice((1,) * 7 + (6,)))

    def example(self, passage: str) -> Example:
        # Drop key-like tokens from the corpus: they are unlabelled and would be learned as negatives.
        words = [
            word for word in passage.split() if not _KEY_CANDIDATE_RE.search(word)
        ] or self._prose()
        if self._random.random() < _NOISY_FRACTION:
            words = map(self._cluttered, words)
        segments = [("{}", word, None) for word in words]
        for template, value, kind in self._insertions():
            punctuation = (
                self._random.choice(("", "", ",", "."))
                if template.endswith("}")
                else ""
            )
            segments.insert(
                self._random.randint(0, len(segments)),
                (template + punctuation, value, kind),
            )
        text, spans = "", []
        for template, value, kind in segments:
            if kind:
                spans.append(
                    Span(
                        kind,
                        start := len(text) + template.index("{"),
                        start + len(value),
                    )
                )
            text += f"{template.format(value)} "
        return Example(text, spans + find_pattern_spans(text))


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Return ``count`` shuffled examples, using each passage at most once and synthetic text for the rest."""
    generator = _ExampleGenerator(seed)
    base_passages = [*passages, *[""] * count][:count]
    random.Random(seed).shuffle(base_passages)
    return [generator.example(passage) for passage in base_passages]
