"""Test doubles for external services. They run on executors and make no network calls.

All tokens and records are synthetic test data.
"""

import json
import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

from innflow.sources.transport import (
    AuthenticationError,
    FileTransport,
    RequestRejectedError,
)


class FakeHotelSystem:
    """Fails each request ``failures`` times, then returns one record dated at its window start."""

    def __init__(self, failures=0):
        self._failures = failures
        self._calls = Counter()

    def __call__(self, request, credentials):
        self._calls[repr(request)] += 1
        attempt = self._calls[repr(request)]
        if attempt == 1 <= self._failures:
            raise TimeoutError(f"no answer for {credentials.access_token}")
        if (
            attempt <= self._failures
            or credentials.access_token != f"secret-{request.branch_code}"
        ):
            return 500, f"cannot serve {credentials.access_token}"
        if request.entity == "Services":
            stay_service = {
                "Id": "stay",
                "IsActive": True,
                "Data": {"Discriminator": "Bookable"},
            }
            return 200, json.dumps(
                {
                    "Services": [
                        stay_service,
                        stay_service | {"Id": "a", "IsActive": False},
                    ]
                }
            )
        record = {
            "Id": f"{request.branch_code}-{request.basis}-{request.start_utc}",
            "FirstName": " ANN ",
            "Options": ["SendMarketingEmails"],
            "ServiceId": (request.service_ids or [None])[0],
            "State": "Started",
            "Amount": {"GrossValue": 1.5},
            f"{(request.basis or 'no').capitalize()}Utc": request.start_utc,
        }
        return 200, json.dumps({request.entity: [record]})


def paged_hotel_system(request, credentials):
    """Simulate a cursor-paginated API that returns three pages of one record each."""
    page = int(request.cursor or 1)
    return (
        200,
        json.dumps({request.entity: [{"Id": page}]}),
        str(page + 1) if page < 3 else None,
    )


class AuthFailingService(FileTransport):
    def authenticate(self):
        raise AuthenticationError("the service refused the key")


class UnreachableService(FileTransport):
    def connect(self, token):
        raise ConnectionRefusedError


class UnreliableService(FileTransport):
    """Rejects or times out on requests whose payload contains one of the given substrings."""

    def __init__(self, spark, folder, rejects=(), times_out=()):
        super().__init__(spark, folder)
        self._failures = dict.fromkeys(rejects, RequestRejectedError) | dict.fromkeys(
            times_out, TimeoutError
        )

    @contextmanager
    def connect(self, token):
        with super().connect(token) as send:

            def send_or_raise(request):
                for substring, error_type in self._failures.items():
                    if substring in request.payload:
                        raise error_type
                send(request)

            yield send_or_raise


class KeyCheckingService(FileTransport):
    """Accepts a record only if it is sent with the access token of the branch in its Id field."""

    @contextmanager
    def connect(self, token):
        with super().connect(token) as send:

            def validate_and_send(request):
                if request.credential != f"secret-{json.loads(request.payload)['Id']}":
                    raise RequestRejectedError
                send(request)

            yield validate_and_send


class WorkerKillingService(FileTransport):
    """Simulates node loss by killing the worker process of the first task to send a request."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self._marker = Path(folder) / "_killed"

    @contextmanager
    def connect(self, token):
        with super().connect(token) as send:

            def send_and_crash_once(request):
                send(request)
                try:
                    self._marker.touch(exist_ok=False)
                except FileExistsError:
                    return
                os._exit(1)

            yield send_and_crash_once
