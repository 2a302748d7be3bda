"""Quality rules that clean a text line by line before they judge the document.

Each line is tested for the punctuation of running text, for navigation and for boilerplate.
Failing lines are removed, and a document that loses too much of its text is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import without

#: Phrases of page furniture in English, German, French and Spanish; a line that holds one and is short is no prose.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here", "cookie policy", "cookie settings",
    "enable javascript", "javascript is disabled", "log in to", "privacy policy", "read more",
    "share on facebook", "share this", "sign up for", "skip to content", "subscribe to our",
    "terms of service", "terms of use", "we use cookies",
    "alle cookies akzeptieren", "alle rechte vorbehalten", "auf facebook teilen", "cookie-einstellungen",
    "datenschutzerklärung", "hier klicken", "javascript aktivieren", "newsletter abonnieren", "nutzungsbedingungen",
    "wir verwenden cookies", "zum inhalt springen",
    "accepter tous les cookies", "activer javascript", "aller au contenu", "cliquez ici", "conditions générales",
    "lire la suite", "nous utilisons des cookies", "paramètres des cookies", "partager sur facebook",
    "politique de confidentialité", "tous droits réservés",
    "aceptar todas las cookies", "activar javascript", "compartir en facebook", "condiciones de uso",
    "configuración de cookies", "haga clic aquí", "ir al contenido", "leer más", "política de privacidad",
    "todos los derechos reservados", "utilizamos cookies",
)
_SENTENCE_MARKS = re.compile(r"[.!?…:;,。！？、，]")
_SEPARATORS = re.compile(r"(?:^|\s)[|»›>•·/]+(?=\s|$)")
_MARKS = re.compile(r"[#*$%&|<>{}\\^~=_]|[!?]{2,}")
_SPACES, _SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_RESULT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words", "base_failed", "kept", "clean_text"]


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the verdict on a document.

    ``marks`` and ``separators`` are the shares of a line's words that may carry symbols or
    stand between separators. ``boilerplate_words`` is the length up to which a line with a
    boilerplate phrase is removed. A menu is a line of ``menu_words`` or more words, all of them
    capitalised, or as many neighbouring lines of ``label_words`` words at most, without any
    punctuation. ``lost`` is the share of words that a document may lose.
    """

    marks: float = 0.3
    separators: float = 0.3
    boilerplate_words: int = 30
    menu_words: int = 3
    label_words: int = 3
    lost: float = 0.5


def line_passes(line: str, words: int, rules: LineRules) -> bool:
    """Whether a line of ``words`` words reads like text."""
    punctuation = len(_MARKS.findall(line)) <= rules.marks * words
    navigation = len(_SEPARATORS.findall(line)) <= rules.separators * words
    if not (punctuation and navigation) or words > rules.boilerplate_words:
        return punctuation and navigation
    lower = line.lower()
    return not any(phrase in lower for phrase in BOILERPLATE)


def menus(lines: list[str], rules: LineRules) -> set[int]:
    """The numbers of the lines that are menus by their shape, whatever their language."""
    found: set[int] = set()
    labels: list[int] = []
    for number, line in enumerate(lines):
        if not line or line.isspace():
            continue
        words = [] if _SENTENCE_MARKS.search(line) else line.split()
        if len(words) >= rules.menu_words and all(w[0].isupper() for w in words):
            found.add(number)
        if 0 < len(words) <= rules.label_words:
            labels.append(number)
            continue
        if len(labels) >= rules.menu_words:
            found.update(labels)
        labels = []
    return found.union(labels) if len(labels) >= rules.menu_words else found


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure(text: str, rules: LineRules) -> tuple[int, int, int, int, int, int, str]:
    """The counts of a text, the words that its failing lines hold, and the lines that pass."""
    words = text.encode().split()
    seen: set[str] = set()
    kept, repeats, lost = [], 0, 0
    lines = text.split("\n")
    navigation = menus(lines, rules)
    for number, line in enumerate(lines):
        count = len(line.encode().split())
        if count:
            repeats += line in seen
            seen.add(line)
            if number in navigation or not line_passes(line, count, rules):
                lost += count
                continue
        kept.append(line)
    letters = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(text.count, _SYMBOLS))
    return len(words), letters, symbols, repeats, repeated_words(words), lost, "\n".join(kept)


def assess(docs: DataFrame, rules: LineRules = LineRules(), text_column: str = "text") -> DataFrame:
    """``docs`` with counts, ``clean_text`` (the text without failing lines) and a verdict.

    Words are separated by ASCII white space. A null text counts as empty. ``base_failed`` says
    that a document has fewer than 50 words or repeats more than half of them; it is never
    ``kept``. Others are kept unless the failing lines hold more than ``rules.lost`` of their
    words. The added columns take the place of columns with their names.
    """

    @F.pandas_udf(f"{_MEASURES}, lost_words long, clean_text string")
    def measured(texts: pd.Series) -> pd.DataFrame:
        rows = [measure(text or "", rules) for text in texts]
        return pd.DataFrame(rows, columns=[*_RESULT[:6], "clean_text"])

    # Spark copies a deterministic function into a later filter on its result, and runs it twice.
    found = without(docs, _RESULT, text_column).withColumn("_found", measured.asNondeterministic()(text_column))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        found.select(*(c for c in found.columns if c != "_found"), "_found.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("lost_words") <= rules.lost * F.col("n_words")))
    )
