"""Name-derived columns: collections, splits, class keys and target file names.

All of these are built-in string expressions, so they stay inside whole-stage code
generation and are pushed wherever Catalyst moves the projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw collections and the split each one feeds: two galleries train, the card scans test.
TRAIN_COLLECTIONS = ("gallery-a", "gallery-b")
TEST_COLLECTIONS = ("cards",)
# First folder of a class-folder path and the split it holds.
SPLIT_FOLDERS = {"train_img": "train", "test_img": "test"}
RAW_PREFIX = "raw/"


def file_name(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def folder(path: Column | str, index: int) -> Column:
    """The ``index``-th (1-based) ``/``-separated part of a path; null if it has fewer."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(index))


def folder_from_end(path: Column | str, index: int) -> Column:
    """The ``index``-th ``/``-separated part counted from the end (1 is the file name)."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-index))


def path_end(path: Column | str, parts: int) -> Column:
    """The last ``parts`` parts of a path, joined by ``/``."""
    return F.substring_index(_col(path), "/", -parts)


def collection(path: Column | str) -> Column:
    """Second folder of a raw path: ``raw/<collection>/<file>``."""
    return folder(path, 2)


def raw_split(collection_col: Column | str) -> Column:
    """``train`` for the gallery collections, ``test`` for the card scans, else null."""
    c = _col(collection_col)
    return (F.when(c.isin(*TRAIN_COLLECTIONS), F.lit("train"))
            .when(c.isin(*TEST_COLLECTIONS), F.lit("test")))


def folder_split(path: Column | str) -> Column:
    """Split named by the first folder of a class-folder path, null for other folders."""
    first = folder(path, 1)
    out = None
    for name, split in SPLIT_FOLDERS.items():
        out = (F.when(first == name, F.lit(split)) if out is None
               else out.when(first == name, F.lit(split)))
    return out


def class_key(name: Column | str) -> Column:
    """First maximal run of ASCII digits in a file name, as text; null if there is none.

    ``[0-9]`` matches ASCII digits only, so other Unicode digits never start a key, and the
    text keeps leading zeros: ``007`` and ``7`` are different classes.
    """
    return F.regexp_substr(_col(name), F.lit("[0-9]+"))


def relative_path(path: Column | str) -> Column:
    """Path without its leading ``raw/``."""
    p = _col(path)
    return F.when(p.startswith(RAW_PREFIX), F.substr(p, F.lit(len(RAW_PREFIX) + 1))).otherwise(p)


def flat_name(rel: Column | str) -> Column:
    """Name inside a class folder: the part after the first ``-``, ``/`` turned into ``$``.

    A name without ``-`` keeps all of it.
    """
    r = _col(rel)
    dash = F.instr(r, "-")
    tail = F.when(dash > 0, F.substr(r, dash + 1)).otherwise(r)
    return F.replace(tail, F.lit("/"), F.lit("$"))


def png_name(name: Column | str) -> Column:
    """File name with its last extension replaced by ``.png``, or ``.png`` appended.

    The last ``.`` counts as an extension start only when it is not the first character.
    """
    n = _col(name)
    has_ext = n.rlike(r"(?s)^.+\.[^.]*$")
    return F.when(has_ext, F.regexp_replace(n, r"(?s)^(.+)\.[^.]*$", "$1.png")).otherwise(F.concat(n, F.lit(".png")))


def standardized_target(path: Column | str) -> Column:
    """``std/`` + root-relative path, with the file's last extension turned into ``.png``."""
    rel = relative_path(path)
    name = file_name(rel)
    parent = F.left(rel, F.length(rel) - F.length(name))
    return F.concat(F.lit("std/"), parent, png_name(name))


def class_target(path: Column | str, key: Column | str) -> Column:
    """``by_class/<class key>/<flat name>``: where the class filing job copies a file."""
    return F.concat(F.lit("by_class/"), _col(key), F.lit("/"), flat_name(relative_path(path)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

