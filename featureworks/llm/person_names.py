"""Detect person names in Latin, Cyrillic and Greek script, and generate surrogates of the same gender and script."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import dropwhile, pairwise, takewhile
from random import Random
from typing import NamedTuple

import regex

# A starter list of common given names. Pass ``NameRecognizer`` a fuller one for the languages in your corpus.
GIVEN_NAMES = {
    "female": """Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Olivia Emma Alice Laura
        Anna Julia Sophie Camille Chloé Claire Marie Maria María Lucía Carmen Isabel Ursula Monika Petra Katrin
        Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия
        Μαρία Ελένη Κατερίνα Σοφία Γεωργία Δήμητρα Ιωάννα Χριστίνα""".split(),
    "male": """James Robert John Michael David William Richard Joseph Thomas Charles Daniel Matthew George Peter Paul
        Pierre Jacques François Louis Antoine José Juan Carlos Miguel Javier Pedro Klaus Jürgen Wolfgang Stefan Lukas
        Иван Сергей Алексей Дмитрий Андрей Михаил Николай Владимир Павел Борис
        Γιώργος Γιάννης Δημήτρης Νίκος Κώστας Χρήστος Βασίλης Μιχάλης""".split(),
}
# Honorifics that precede a name, keyed by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Frau Mme Mlle Madame Sra Señora Госпожа".split(),
    "male": "Mr Herr Monsieur Sr Señor Господин".split(),
    "": "Dr Prof".split(),
}
NAME_KINDS = ("given_name", "surname")

# English words that indicate a location or organisation, and words capitalised only at the start of a sentence.
_NON_PERSON_WORDS = set(
    """airport association avenue bank bridge center centre church city college committee company corp council county
    court foundation government group hall hospital hotel inc institute island lake library license ltd ministry museum
    park police river road school square station street times university""".split()
)
_SENTENCE_STARTERS = set(
    """after also and as at because before but by dear for from hello hi however if in last later meanwhile next now on
    so soon then to today when while with yesterday""".split()
)
# Verbs whose subject or object is a person.
_PERSON_VERBS = "met|told|asked|thanked|married|phoned|emailed|interviewed"
_BEFORE_NAME_PATTERN = regex.compile(
    rf"(?ir)\b(?:{_PERSON_VERBS}|dear|named|name is|name:|sincerely,|regards,|signed by)\s{{1,4}}"
)
_AFTER_NAME_PATTERN = regex.compile(
    rf" (?:{_PERSON_VERBS}|said|says|wrote|replied|died|was born|was arrested)\b|, aged? \d"
)
_LIST_SEPARATOR_PATTERN = regex.compile(",? (?:and|or|&) |, ")

# Consonants and vowels used to generate synthetic names.
_LETTERS_BY_SCRIPT = {
    "LATIN": ("bdfghklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφ", "αειο"),
}
# Surname suffixes that indicate gender.
_GENDERED_SUFFIX_PATTERN = regex.compile(
    "(?:[оеё]ва?|ина?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[αάηή]ς?|[oe]v[aá]?|sk[aiy]|son|dóttir)$"
)
_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]+(?:-\p{Lu}[\p{L}\p{M}]+)*"
_CAPITALISED_WORD_PATTERN = regex.compile(rf"\b{_WORD_PATTERN}\b")
_NAME_INFIX_PATTERN = regex.compile(
    r"(?: \p{Lu}\.){0,4} (?:(?:van|von|de|der|del|da|di) ){0,2}"
)
_TWO_WORD_NAME_PATTERN = regex.compile(
    rf"\p{{Lu}}[\p{{Ll}}\p{{M}}]*+{_NAME_INFIX_PATTERN.pattern}\p{{Lu}}"
)
_MAILBOX_TOKEN_PATTERN = regex.compile(r"\p{L}{2,}")
_ATTEMPTS_FROM_LIST = 3
_ATTEMPTS_PER_LENGTH = 4


def get_script(character: str) -> str:
    return unicodedata.name(character, "LATIN").split()[0]


class NamePart(NamedTuple):
    """The role of a word in a person's name. An empty gender means unknown."""

    kind: str
    gender: str = ""


class NameRecognizer:
    """Rule-based name recogniser using runs of capitalised words and their context. Names are handled in lower case."""

    def __init__(
        self,
        given_names: Mapping[str, list[str]] = GIVEN_NAMES,
        titles: Mapping[str, list[str]] = TITLES,
    ):
        self._gender, self._titles = (
            {
                word.lower(): gender
                for gender, words in words_by_gender.items()
                for word in words
            }
            for words_by_gender in (given_names, titles)
        )
        self._alike = defaultdict(list)
        for name, gender in sorted(self._gender.items()):
            self._alike[gender, get_script(name[0])].append(name)

    def find(
        self,
        text: str,
        mailboxes: Iterable[str] = (),
        known_names: Mapping[str, NamePart] | None = None,
    ) -> Iterator[tuple[NamePart, int, int]]:
        """Yield each name part with its start and end offsets.

        A word in ``known_names``, or detected as a name once, is matched wherever it is capitalised in the text.

        A run of capitalised words of any length is a name after a title, or from a listed given name onward. A run of
        two or more also qualifies if it is next to a cue such as "said" or "Dear", follows another name in a list, or
        matches one of the text's ``mailboxes`` (lower-case email local parts). The last word is the surname; the others
        are given names, with the gender inferred from the title or a listed given name. Words such as "Street" or
        "Bank" are excluded.
        """
        mailbox_pairs = {
            frozenset(pair)
            for mailbox in mailboxes
            for pair in pairwise(_MAILBOX_TOKEN_PATTERN.findall(mailbox))
        }
        words = [word.lower() for word in _CAPITALISED_WORD_PATTERN.findall(text)]
        if (
            not known_names
            and self._titles.keys().isdisjoint(words)
            and not _TWO_WORD_NAME_PATTERN.search(text)
        ):
            return
        matches, name_parts, prev_end = (
            list(_CAPITALISED_WORD_PATTERN.finditer(text)),
            {},
            None,
        )
        for run in self._runs(text, matches):
            if name_matches := self._person(text, run, mailbox_pairs, prev_end):
                prev_end = name_matches[-1].end()
                for word, part in self._parts(
                    [match[0].lower() for match in name_matches], run[0][0].lower()
                ):
                    name_parts[word] = min(
                        part,
                        name_parts.get(word, part),
                        key=lambda p: (p.kind, not p.gender),
                    )
        name_parts |= known_names or {}
        yield from (
            (name_parts[word], *match.span())
            for word, match in zip(words, matches)
            if word in name_parts
        )

    def invent_given_name(
        self, name: str, gender: str, random: Random, attempt: int
    ) -> str:
        """Pick a listed name of the same gender and script, or after repeated collisions generate one with its suffix.

        If the gender is unknown, the surrogate keeps the original suffix, which indicates gender in most languages.
        """
        candidates = self._alike.get((gender, get_script(name[0])))
        if not candidates:
            return _generate_syllables(name, random, 2, attempt) + name[-2:]
        candidate = random.choice(candidates)
        return (
            candidate
            if attempt < _ATTEMPTS_FROM_LIST
            else _generate_syllables(name, random, 2, attempt) + candidate[-3:]
        )

    def invent_surname(self, name: str, random: Random, attempt: int) -> str:
        """Generate a surname that preserves the script, approximate length, hyphenation and any gendered suffix."""
        parts = []
        for part in name.split("-"):
            suffix = (
                match[0] if (match := _GENDERED_SUFFIX_PATTERN.search(part)) else ""
            )
            parts.append(
                _generate_syllables(
                    part, random, max((len(part) - len(suffix)) // 2 + 1, 3), attempt
                )[:-1]
                + suffix
            )
        return "-".join(parts)

    def _runs(self, text: str, words: list[regex.Match]) -> Iterator[list[regex.Match]]:
        """Group adjacent words into candidate names. A title always starts a new run."""
        run = []
        for word in words:
            if run:
                end = run[-1].end() + (
                    run[-1][0].lower() in self._titles
                    and text.startswith(".", run[-1].end())
                )
                if word[0].lower() in self._titles or not _NAME_INFIX_PATTERN.fullmatch(
                    text, end, word.start()
                ):
                    yield run
                    run = []
            run.append(word)
        yield from [run] if run else []

    def _person(
        self,
        text: str,
        run: list[regex.Match],
        mailbox_pairs: set,
        prev_end: int | None,
    ) -> list[regex.Match]:
        """Return the words of a run that form a name, if any. ``prev_end`` is the end offset of the previous name."""
        if run[0][0].lower() in self._titles:
            return [
                *run[1:2],
                *takewhile(
                    lambda word: word[0].lower() not in _NON_PERSON_WORDS, run[2:]
                ),
            ]
        run = list(dropwhile(lambda word: word[0].lower() in _SENTENCE_STARTERS, run))
        words = [word[0].lower() for word in run]
        if len(run) > 1 and "the" not in words and _NON_PERSON_WORDS.isdisjoint(words):
            start = run[0].start()
            follows_name = prev_end and _LIST_SEPARATOR_PATTERN.fullmatch(
                text, prev_end, start
            )
            matches_mailbox = not mailbox_pairs.isdisjoint(
                map(frozenset, [*pairwise(words), (words[0], words[-1])])
            )
            if (
                follows_name
                or matches_mailbox
                or _BEFORE_NAME_PATTERN.match(text, 0, start)
                or _AFTER_NAME_PATTERN.match(text, run[-1].end())
            ):
                return run
        given_idx = next(
            (i for i, word in enumerate(words[:-1]) if word in self._gender), len(run)
        )
        return [
            *run[given_idx : given_idx + 2],
            *takewhile(
                lambda word: word[0].lower() not in _NON_PERSON_WORDS,
                run[given_idx + 2 :],
            ),
        ]

    def _parts(self, words: list[str], title: str) -> Iterator[tuple[str, NamePart]]:
        gender = self._titles.get(title) or next(
            filter(None, map(self._gender.get, words[:-1])), ""
        )
        for position, word in enumerate(words, start=1):
            is_given = position < len(words) or word in self._gender
            yield word, (
                NamePart("given_name", self._gender.get(word, gender))
                if is_given
                else NamePart("surname")
            )


def _generate_syllables(original: str, random: Random, count: int, attempt: int) -> str:
    consonants, vowels = _LETTERS_BY_SCRIPT.get(
        get_script(original[0]), _LETTERS_BY_SCRIPT["LATIN"]
    )
    count += attempt // _ATTEMPTS_PER_LENGTH
    return "".join(
        random.choice(consonants) + random.choice(vowels) for _ in range(count)
    )
