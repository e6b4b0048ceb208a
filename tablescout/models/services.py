"""Clients for hosted models: HTTP endpoints, and offline stubs for dry runs without network access."""

import json
import logging
import os
import re
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException

import numpy as np
from pyspark.sql import SparkSession

from tablescout.models.hosted import (
    CallPolicy,
    HostedAnswerer,
    HostedEmbedder,
    InputRejectedError,
    TransientModelError,
)
from tablescout.search.matrices import normalize_rows

log = logging.getLogger(__name__)

HOSTED_DIMS = 3072
OFFLINE_MAX_CHARS = 32_000
OFFLINE_CALLS_PER_FAILURE = 7

_REFUSALS = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
    HTTPStatus.UNPROCESSABLE_ENTITY,
)
_TRY_AGAIN = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


@dataclass(frozen=True)
class HttpModel:
    """HTTP client for an endpoint that accepts ``{"model": ..., "input": ...}``.

    The API key is read on each executor from the environment variable named by ``key_variable``, so it
    never appears in a query plan, log or checkpoint.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 120

    def embed(self, texts: Sequence[str]) -> list[list[float]]:
        """Return embeddings in input order, parsed from ``{"data": [{"index": ..., "embedding": ...}]}``."""
        results = json.loads(self._post(list(texts)))["data"]
        return [
            result["embedding"]
            for result in sorted(results, key=lambda result: result["index"])
        ]

    def answer(self, prompt: str) -> tuple[str, str]:
        """Return the joined ``output_text`` parts of ``{"output": [{"content": [...]}]}`` and the raw response."""
        raw = self._post(prompt)
        parts = (
            part
            for message in json.loads(raw).get("output") or []
            for part in message.get("content") or []
        )
        return (
            "".join(
                part["text"] for part in parts if part.get("type") == "output_text"
            ),
            raw,
        )

    def _post(self, model_input: str | list[str]) -> str:
        body = json.dumps({"model": self.model, "input": model_input}).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        if self.key_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.read().decode()
        except urllib.error.HTTPError as exc:
            if exc.code in _REFUSALS:
                raise InputRejectedError(f"HTTP {exc.code}") from exc
            if exc.code in _TRY_AGAIN or exc.code >= HTTPStatus.INTERNAL_SERVER_ERROR:
                raise TransientModelError(f"HTTP {exc.code}") from exc
            raise
        except (OSError, HTTPException) as exc:
            raise TransientModelError(str(exc)) from exc


def offline_vectors(texts: Sequence[str], dims: int) -> np.ndarray:
    """Embed texts offline using feature hashing. Like a hosted model, this rejects empty or oversized input."""
    counts = np.zeros((len(texts), dims), np.float32)
    for row, text in zip(counts, texts):
        if not 0 < len(text) <= OFFLINE_MAX_CHARS:
            raise InputRejectedError("empty or too long")
        for word in re.findall(r"[^\W_]+", text.casefold()):
            row[zlib.crc32(word.encode()) % dims] += 1
    return normalize_rows(counts).astype(np.float32)


def offline_answer(prompt: str) -> tuple[str, str]:
    """Return a stub answer in Azerbaijani with the fully qualified name of the first object in the prompt."""
    match = re.search(
        r"^Metadata:\n- (TABLE|COLUMN): (.+?)(?: \(| — )", prompt, re.MULTILINE
    )
    if match is None:
        text = "Metadatada uyğun məlumat tapılmadı."
    else:
        text = f"Ən uyğun {'cədvəl' if match[1] == 'TABLE' else 'sütun'}: {match[2]}."
    return text, json.dumps({"text": text})


class FlakyModelStub:
    """Stub that raises a transient error on a task's first call, then every ``OFFLINE_CALLS_PER_FAILURE`` calls."""

    POLICY = CallPolicy(first_wait_seconds=0)

    def __init__(self, call: Callable):
        self._call, self._attempts = call, 0

    def __call__(self, model_input):
        self._attempts += 1
        if self._attempts % OFFLINE_CALLS_PER_FAILURE == 1:
            raise TransientModelError("busy")
        return self._call(model_input)


def _resolve_endpoint(
    spark: SparkSession, role: str, allow_offline: bool
) -> HttpModel | None:
    prefix = f"spark.tablescout.{role}"
    if url := spark.conf.get(f"{prefix}.url", None):
        return HttpModel(
            url,
            spark.conf.get(f"{prefix}.model"),
            spark.conf.get(f"{prefix}.keyVariable", None),
        )
    if not allow_offline:
        raise RuntimeError(f"Set {prefix}.url and {prefix}.model to use a hosted model")
    log.warning("%s.url is not set; using the offline stand-in", prefix)
    return None


def hosted_embedder(
    spark: SparkSession, dims: int = HOSTED_DIMS, allow_offline: bool = False
) -> HostedEmbedder:
    """The model in ``spark.tablescout.embedding.url``, ``.model`` and ``.keyVariable``.

    With ``allow_offline``, a session without one gets a stand-in whose vectors are labelled ``offline-<dims>``.
    """
    if endpoint := _resolve_endpoint(spark, "embedding", allow_offline):
        return HostedEmbedder(endpoint.model, dims, endpoint.embed)
    stub = FlakyModelStub(partial(offline_vectors, dims=dims))
    return HostedEmbedder(f"offline-{dims}", dims, stub, policy=FlakyModelStub.POLICY)


def hosted_answerer(spark: SparkSession, allow_offline: bool = False) -> HostedAnswerer:
    """Create the answerer configured by ``spark.tablescout.answer.*``, falling back to a stub if ``allow_offline``."""
    if endpoint := _resolve_endpoint(spark, "answer", allow_offline):
        return HostedAnswerer(endpoint.answer)
    return HostedAnswerer(FlakyModelStub(offline_answer), FlakyModelStub.POLICY)
