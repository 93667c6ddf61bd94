"""In-process test service for running pipelines without a server or network."""

from rowcall.testing.service import InFlightService, TestService, in_flight_session, service_session

__all__ = ["InFlightService", "TestService", "in_flight_session", "service_session"]
