"""Client for the chat completions HTTP API that most model providers and gateways support."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from http import HTTPStatus
from urllib.request import Request

from rolewatch.inference.calls import RequestRefused, ServiceBusy
from rolewatch.sources.transport import BUSY_STATUSES, Reply, send_request


@dataclass(frozen=True)
class ChatModel:
    """Sends each prompt as a single user message to the model ``name`` at ``url``. Raises if the request fails."""

    url: str
    name: str
    api_key: str | None = field(default=None, repr=False)
    max_reply_tokens: int = 1024
    send: Callable[[Request], Reply] = send_request
    reply_schema: Mapping | None = None
    idempotency_key: str | None = None

    def bound_to(self, reply_schema: Mapping) -> "ChatModel":
        """Return a copy that requests structured output matching the given JSON schema."""
        return replace(self, reply_schema=reply_schema)

    def keyed_by(self, idempotency_key: str) -> "ChatModel":
        """Return a copy that sends an idempotency key, so the service can deduplicate repeated requests."""
        return replace(self, idempotency_key=idempotency_key)

    def __call__(self, prompt: str) -> str:
        payload = {
            "model": self.name,
            "max_tokens": self.max_reply_tokens,
            "messages": [{"role": "user", "content": prompt}],
        }
        if self.reply_schema:
            schema_spec = {"name": "reply", "strict": True, "schema": self.reply_schema}
            payload["response_format"] = {
                "type": "json_schema",
                "json_schema": schema_spec,
            }
        request = Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        if self.idempotency_key:
            request.add_header("Idempotency-Key", self.idempotency_key)
        if self.api_key:
            request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        status, body, retry_after = Reply(*self.send(request))
        if status in BUSY_STATUSES:
            raise ServiceBusy(f"status {status}", retry_after)
        if status in range(400, 500) and status != HTTPStatus.REQUEST_TIMEOUT:
            raise RequestRefused(f"status {status}")
        if body is None:
            raise ConnectionError(f"status {status}" if status else "no answer")
        return json.loads(body)["choices"][0]["message"]["content"]
