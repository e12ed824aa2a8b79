"""Resend behaviour of the delivery step against scripted clients."""

import pytest

from quakelake.operators.delivery import DeliveryFailed, send_batch


class Scripted:
    """Fails the records listed for each call, by position in that call."""

    def __init__(self, failures):
        self.failures = list(failures)
        self.calls = []

    def put_record_batch(self, records):
        self.calls.append(list(records))
        bad = self.failures.pop(0) if self.failures else set()
        responses = [{"ErrorCode": "x"} if i in bad else {} for i in range(len(records))]
        return {"FailedPutCount": len(bad), "RequestResponses": responses}


def test_only_failed_records_are_resent():
    client = Scripted([{1, 3}])
    waits = []
    attempts = send_batch(client, [b"a", b"b", b"c", b"d", b"e"], sleep=waits.append)
    assert client.calls[1] == [b"b", b"d"]
    assert attempts == [1, 2, 1, 2, 1]
    assert waits == []


def test_always_failing_record_gives_six_calls_then_error():
    client = Scripted([{0}] * 10)
    waits = []
    with pytest.raises(DeliveryFailed):
        send_batch(client, [b"a"], sleep=waits.append)
    assert len(client.calls) == 6
    assert waits == [1, 2, 4, 8, 16]
