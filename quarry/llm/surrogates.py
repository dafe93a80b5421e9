"""Replacement of personal data by consistent surrogates.

E-mail addresses, internet addresses, card, phone and social-security numbers and
personal names are replaced by others of the same type: a card number stays valid
under its checksum, punctuation stays, letters keep script, case and vowels, a first
name becomes another of the same gender and script.  Replacement is a keyed
permutation of all strings of one format, so the same entity gets the same surrogate
everywhere and two entities never share one.  A check over the whole corpus confirms
this before any text is changed, and moves on to a further key if it does not hold.

People are found by a common first name before a surname, a title, an introduction or
the end of a letter, and from then on by either name alone.  Not found are rare first
names without such a sign, people only called by a first name, names in capitals or in
scripts other than Latin and Cyrillic, inflected forms, second surnames, and phone
numbers written as bare digits without a country code.

Null texts stay null; texts without personal data stay as they are.
"""

from __future__ import annotations

import re
import secrets
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.frames import map_texts

# Common first names by gender and script; a surrogate comes from the same list.
FIRST_NAMES = tuple(names.split() for names in (
    """Abigail Adriana Agnes Aisha Alexandra Alice Alicia Alison Amanda Amélie Amy Ana Andrea Angela Angelika Anita Anja
    Ann Anna Anne Annette Antonia Ashley Astrid Barbara Beatriz Birgit Brenda Brigitte Camille Carmen Carol Carolina
    Caroline Catherine Cecilia Céline Charlotte Chiara Chloé Christina Christine Claire Clara Claudia Cristina Cynthia
    Daniela Deborah Diana Donna Dorothy Elena Elisabeth Elizabeth Ella Emily Emma Erika Esther Eva Fatima Fiona
    Francesca Françoise Gabriela Giulia Gloria Greta Hannah Heather Heidi Heike Helen Helena Inés Ingrid Irene Isabel
    Isabella Jana Jane Janet Jennifer Jessica Joan Johanna Judith Julia Julie Karen Karin Kate Katharina Katherine
    Kathleen Katja Kelly Kimberly Laura Lena Leonie Linda Lisa Louise Lucía Lucy Manon Margaret Maria María Marie
    Marina Marta Martha Martina Mary Megan Melanie Melissa Mia Michelle Monica Monika Nadia Nancy Natalie Nathalie
    Nicole Nina Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca Renate Rosa Ruth Sabine Samantha Sandra
    Sara Sarah Sharon Silvia Simone Sofia Sofía Sophia Sophie Stephanie Susan Susanne Sylvie Teresa Theresa Ursula
    Valentina Valérie Vanessa Veronica Victoria Virginia Wendy Yasmin Yvonne Zoe""",
    """Aaron Adam Ahmed Alan Albert Alberto Alejandro Alexander Alexandre Ali Álvaro Andreas Andrew Andrés Anthony Antoine
    Antonio Arjun Arthur Benjamin Bernd Bernhard Brandon Brian Bruno Carl Carlos Charles Christian Christopher Claude
    Craig Daniel David Dennis Diego Dieter Dirk Donald Douglas Dylan Edward Emmanuel Enrique Eric Erik Ethan Eugene
    Felipe Felix Fernando Florian Francisco François Frank Franz Friedrich Gabriel Gary George Gerald Gerhard Gilles
    Giovanni Gregory Guillaume Günter Hans Harald Harold Harry Heinrich Heinz Helmut Henri Henry Hugo Ian Ignacio Jacob
    Jacques James Jan Jason Javier Jean Jeffrey Jens Jeremy Joachim Joe Johann John Jonas Jonathan Jorge José Joseph
    Joshua Juan Julien Jürgen Justin Karl Keith Kenneth Kevin Klaus Kyle Larry Lars Laurent Lawrence Leon Liam Louis
    Luca Lucas Luis Lukas Manfred Manuel Marc Marco Marcus Mario Markus Martin Mateo Matthew Matthias Max Maximilian
    Michael Michel Miguel Mohamed Mohammed Nathan Nicholas Nicolas Noah Oliver Olivier Oscar Pablo Patrick Paul Pedro
    Peter Philip Philippe Pierre Rafael Rainer Ralf Ralph Ramón Raymond René Ricardo Richard Robert Roberto Roger Roland
    Ronald Ryan Samuel Scott Sean Sebastian Sergio Simon Stefan Stephen Steven Sven Thierry Thomas Timothy Tobias Todd
    Tom Tyler Uwe Vincent Walter Werner William Wolfgang Xavier Yusuf Yves Zachary""",
    """Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Евгения Екатерина Елена Елизавета
    Зинаида Инна Ирина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана
    Олеся Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""",
    """Александр Алексей Анатолий Андрей Антон Артём Артур Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
    Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин
    Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимур Фёдор Юрий
    Ярослав""",
))
LISTED = frozenset(n for names in FIRST_NAMES for n in names)
# Characters that may stand for each other.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ", "äöüáéíóúàèêç")
_ALPHABET = {c: a for a in ALPHABETS for c in a}

EMAIL, IP, CARD, SSN, PHONE = "email", "ip", "card", "ssn", "phone"
NAME, GIVEN, SURNAME = "name", "given", "surname"
PATTERNS = (
    (EMAIL, re.compile(r"[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")),
    (IP, re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)", re.ASCII)),
    (CARD, re.compile(r"(?<![\w+])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\w)", re.ASCII)),
    (SSN, re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", re.ASCII)),
    # With a country code; in groups of three and four; in pairs; an area code and one long group.
    (PHONE, re.compile(r"""(?<!\w)(?:(?:\+|00)(?:1(?:[ .()/-]{0,3}\d){10}|[2-9](?:[ .()/-]{0,3}\d){7,13})
                           |(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}
                           |0\d(?:[ .-]\d\d){4}
                           |0\d{2,4}[ /-]\d{5,8})(?![\w-])""".replace("[ ", "[\\ "), re.ASCII | re.VERBOSE)),
)
COUNTRY = re.compile(r"(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")

_WORD = r"(?:[A-ZÀ-ÖØ-ÞŁŚŠŽĆČА-ЯЁ][^\W\d_]+(?:['’-][^\W\d_]+)*|[OD]['’][^\W\d_]+)"
_PARTS = r"(?:(?:van|von|der|den|de|del|la|las|los|di|da|dos|du|le|ten|zu|bin|al) )*"
_NEXT = rf"(?: (?:[A-ZА-Я]\.|{_PARTS}{_WORD}))"
RUN = re.compile(rf"\b{_WORD}{_NEXT}*")
TITLED = re.compile(
    r"\b(?:(?:Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herrn?|Frau|Monsieur|Madame|Mme|Mlle|Señora?|Sra?|Doña"
    rf"|[Гг]осподин|[Гг]оспожа|г-н|г-жа)\.? )+({_PARTS}{_WORD}(?: {_PARTS}{_WORD})?)")
INTRODUCED = re.compile(
    r"\b(?:[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут) "
    rf"({_WORD}{_NEXT}{{0,2}})")
SIGNED = re.compile(
    r"\b(?:(?:[Rr]egards|[Ss]incerely|[Yy]ours|Best|Cheers|Cordialement|Saludos|Atentamente|[Сс] уважением),|Grüßen?,?)"
    r"[ \r]*\n\s*(?!(?:The|Your|Das|Die|Ihr|Ihre|Votre|El|La|Ваш|Ваша) )"
    rf"({_WORD}{_NEXT}{{0,2}})(?=[ \r]*(?:[,\n]|$))")
ENTITIES = "array<struct<kind:string,start:bigint,end:bigint,surrogate:string,entity:string>>"


# Rounds before and after the change that makes a surrogate differ.
ROUNDS = 3


class Surrogates:
    """Keyed replacements; every method is a one-to-one mapping within a format."""

    def __init__(self, key: bytes) -> None:
        self.key = blake2b(key).digest()
        self.first = {}
        for names in FIRST_NAMES:
            turn = sorted(names, key=lambda n: self._stream(n, 8))
            self.first |= dict(zip(turn, turn[1:] + turn[:1], strict=True))

    def _stream(self, text: str, n: int) -> bytes:
        out = b""
        while len(out) < n:
            out += blake2b(f"{len(out)}:{text}".encode(), key=self.key).digest()
        return out

    def permuted(self, text: str, use: str) -> str:
        """Another text in which each character keeps its alphabet; no two texts share one.

        Feistel rounds over even and odd places, a change of one character, and the same
        rounds backwards: as the change is never none, neither is the whole.
        """
        chars = list(text)
        places = [i for i, c in enumerate(chars) if c in _ALPHABET]

        def shift(ours: list[int], theirs: list[int], turn: int, sign: int) -> None:
            by = self._stream(f"{use}:{turn}:{len(text)}:" + "".join(chars[i] for i in theirs), 2 * len(ours))
            for k, i in enumerate(ours):
                alphabet = _ALPHABET[chars[i]]
                step = int.from_bytes(by[2 * k:2 * k + 2], "little")
                step = sign * step if sign else 1 + step % (len(alphabet) - 1)
                chars[i] = alphabet[(alphabet.index(chars[i]) + step) % len(alphabet)]

        for turn in range(ROUNDS):
            shift(places[turn % 2::2], places[1 - turn % 2::2], turn, 1)
        shift(places[:1], places[1:], ROUNDS, 0)
        for turn in reversed(range(ROUNDS)):
            shift(places[turn % 2::2], places[1 - turn % 2::2], turn, -1)
        return "".join(chars)

    def given(self, name: str) -> str:
        """Another first name; one that is not listed never becomes a listed one, which stands for others."""
        if name in self.first:
            return self.first[name]
        name = self.permuted(name, GIVEN)
        while name in self.first:
            name = self.permuted(name, GIVEN)
        return name

    def of(self, kind: str, text: str) -> str:
        if kind == EMAIL:
            name, domain = text.split("@")
            host, top = domain.rsplit(".", 1)
            return f"{self.permuted(name, 'mailbox')}@{self.permuted(host, 'host')}.{top}"
        if kind == IP:
            parts = [int(x) for x in text.split(".")]
            left, right = parts[0] << 8 | parts[1], parts[2] << 8 | parts[3]
            for turn in range(6):
                left, right = right, left ^ int.from_bytes(self._stream(f"ip:{turn}:{right}", 2)[:2], "little")
            return f"{left >> 8}.{left & 255}.{right >> 8}.{right & 255}"
        if kind == CARD:
            digits = self.permuted(text[:-1], "card")
            return digits + str((int(text[-1]) + _luhn(text[:-1]) - _luhn(digits)) % 10)
        if kind == SURNAME:
            return " ".join(x if x.islower() else self.permuted(x, SURNAME) for x in text.split(" "))
        if kind == GIVEN:
            return self.given(text)
        if kind == NAME:
            *given, last = text.split(" ")
            return " ".join([*(x if x.islower() else self.given(x) for x in given), self.permuted(last, SURNAME)])
        country = COUNTRY.match(text)
        keep = country.end() if country else 0
        return text[:keep] + self.permuted(text[keep:], kind + text[:keep])


def _luhn(digits: str) -> int:
    """Weighted digit sum of a card number without its check digit."""
    plain = [int(c) for c in digits if c.isdigit()][::-1]
    return sum(x if i % 2 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(plain))


def people(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of names: listed first names before a surname, and names after a title or an introduction."""
    found = []
    for run in RUN.finditer(text):
        words = [(m.start() + run.start(), m.end() + run.start(), m[0]) for m in re.finditer(r"[^ ]+", run[0])]
        at = 0
        while at < len(words) - 1:
            end = at + 1
            if words[at][2].split("-")[0] in LISTED:
                # Further first names, initials and particles lead to the surname.
                while end < len(words) - 1 and (words[end][2] in LISTED or words[end][2][-1] == "." or words[end][2].islower()):
                    end += 1
                if words[end][2][-1] != ".":
                    found.append((words[at][0], words[end][1], NAME))
                end += 1
            at = end
    for pattern, alone in ((TITLED, SURNAME), (INTRODUCED, GIVEN), (SIGNED, GIVEN)):
        for m in pattern.finditer(text):
            if all(m.end(1) <= a or m.start(1) >= b for a, b, _ in found):
                capitals = sum(not x.islower() for x in m[1].split(" "))
                found.append((*m.span(1), NAME if capitals > 1 else alone))
    return found


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of personal data, without overlaps; earlier kinds take precedence.

    The first name and the surname of a person found also count where they stand alone.
    """
    found: list[tuple[int, int, str]] = []
    free = lambda a, b: all(b <= x or a >= y for x, y, _ in found)
    digits = re.search(r"\d", text)
    for kind, pattern in PATTERNS:
        if "@" in text if kind == EMAIL else digits:
            found += [(*m.span(), kind) for m in pattern.finditer(text) if free(*m.span())]
    named = [x for x in people(text) if free(*x[:2])]
    found += named
    alone: dict[str, str] = {}
    for a, b, kind in named:
        *given, last = (x for x in text[a:b].split(" ") if not x.islower())
        alone.setdefault(last, GIVEN if kind == GIVEN else SURNAME)
        alone |= {x: GIVEN for x in given[:1]}
    if alone:
        parts = "|".join(map(re.escape, sorted(alone, key=len, reverse=True)))
        found += [(*m.span(), alone[m[0]]) for m in re.finditer(rf"\b(?:{parts})\b", text) if free(*m.span())]
    return sorted(found)


def replace_entities(docs: DataFrame, key: bytes, *, texts: bool = True) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``entities`` (old places, surrogate, keyed hash).

    Without ``texts`` only the entities are returned.
    """
    names = Surrogates(key)

    def work(column: pa.Array) -> list:
        out, listed = [], []
        for text in column.to_pylist():
            parts, at, own = [], 0, []
            for a, b, kind in entities(text or ""):
                old = text[a:b]
                new = names.of(kind, old)
                own.append({"kind": kind, "start": a, "end": b, "surrogate": new,
                            "entity": blake2b(old.encode(), key=names.key, digest_size=16).hexdigest()})
                parts += [text[at:a], new]
                at = b
            out.append("".join([*parts, text[at:]]) if own else text)
            listed.append(own)
        return [out, listed] if texts else [listed]

    return map_texts(docs, "text", work, f"{'text string, ' if texts else ''}entities {ENTITIES}")


def collisions(found: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity of a kind (of ``entities`` columns)."""
    each = found.select(F.explode("entities").alias("e")).select("e.kind", "e.surrogate", "e.entity").distinct()
    return each.groupBy("kind", "surrogate").count().where("count > 1")


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``replace_entities`` under the first key derived from ``key`` that is free of collisions.

    Whoever has the key can restore the originals, so keep it secret."""
    attempt = 0
    while collisions(replace_entities(docs, key + bytes([attempt]), texts=False)).limit(1).count():
        attempt += 1
    return replace_entities(docs, key + bytes([attempt]))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and what was replaced where.

    Each run has a key of its own that is not kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_surrogates(docs, secrets.token_bytes(32)).withColumn("n_entities", F.size("entities"))
