"""Reference implementation of the account rules that processes requests sequentially."""

import hashlib
from datetime import timedelta

from kerbstone.functions.text import WHITESPACE


class AccountModel:
    """In-memory model of the four account tables. New rows use the creating request's ID."""

    def __init__(self, app_users, machines, auth_sessions, refresh_tokens):
        self.app_users = app_users
        self.machines = machines
        self.auth_sessions = auth_sessions
        self.refresh_tokens = refresh_tokens

    def apply(self, requests):
        """Process requests in time order, skipping duplicates, and return outcomes by request ID."""
        outcomes = {}
        for request in sorted(
            requests, key=lambda r: (r["requested_at"], r["request_id"])
        ):
            if request["request_id"] not in outcomes:
                text_fields = (
                    "email",
                    "display_name",
                    "machine_uid",
                    "device_name",
                    "refresh_token",
                )
                normalized = request | {
                    name: (request[name] or "").strip(WHITESPACE)
                    for name in text_fields
                }
                normalized["email"] = "".join(
                    char.lower()[0] for char in normalized["email"]
                )
                outcomes[request["request_id"]] = getattr(self, request["endpoint"])(
                    normalized
                )
        return outcomes

    def register(self, request):
        if "@" not in request["email"]:
            return "invalid_email"
        if not 1 <= len(request["display_name"].encode()) <= 120:
            return "invalid_display_name"
        if (request["password_bytes"] or 0) < 8 or request["password_hash"] is None:
            return "invalid_password"
        if find(self.app_users, email=request["email"]):
            return "already_exists"
        self.app_users.append(
            request | new_row_fields(request) | {"updated_at": request["requested_at"]}
        )
        return "created"

    def login(self, request):
        if "@" not in request["email"]:
            return "invalid_email"
        if not request["password_bytes"]:
            return "password_required"
        if not has_valid_machine_uid(request):
            return "invalid_machine"
        user = find(
            self.app_users,
            email=request["email"],
            password_hash=request["password_hash"],
        )
        if not user:
            return "invalid_credentials"

        machine = find(self.machines, machine_uid=request["machine_uid"])
        if not machine:
            machine = new_row_fields(request) | {"machine_uid": request["machine_uid"]}
            self.machines.append(machine)
        machine["device_name"] = request["device_name"] or machine.get("device_name")
        machine["last_seen_at"] = request["requested_at"]
        for session in self.auth_sessions:
            if not session.get("revoked_at") and session["user_id"] == user["id"]:
                self.end(session, request, "user logged in from another machine")
            if not session.get("revoked_at") and session["machine_id"] == machine["id"]:
                self.end(session, request, "machine assigned to another user")
        session = new_row_fields(request, 720) | {
            "user_id": user["id"],
            "machine_id": machine["id"],
        }
        self.auth_sessions.append(session)
        self.issue(request, session["id"], user["id"])
        return "ok"

    def refresh(self, request):
        error, token, session = self.presented(request)
        if token and any(
            row.get("revoked_at") or request["requested_at"] > row["expires_at"]
            for row in (token, session)
        ):
            return "invalid_token"
        if error:
            return error
        revoke(token, request, "refresh token rotation")
        token["replaced_by_token_id"] = self.issue(
            request, session["id"], token["user_id"]
        )
        return "ok"

    def logout(self, request):
        error, _, session = self.presented(request)
        if not error:
            self.end(session, request, "logout")
        return error or "logged_out"

    def presented(self, request):
        if not request["refresh_token"] or not has_valid_machine_uid(request):
            return "invalid_input", None, None
        digest = hashlib.sha256(request["refresh_token"].encode()).hexdigest()
        token = find(self.refresh_tokens, token_hash=digest)
        session = token and find(self.auth_sessions, id=token["session_id"])
        machine = session and find(self.machines, id=session["machine_id"])
        if not machine:
            return "invalid_token", None, None
        is_same_machine = machine["machine_uid"] == request["machine_uid"]
        return None if is_same_machine else "machine_mismatch", token, session

    def issue(self, request, session_id, user_id):
        token = new_row_fields(request, 168) | {
            "session_id": session_id,
            "user_id": user_id,
        }
        self.refresh_tokens.append(token)
        return token["id"]

    def end(self, session, request, reason):
        tokens = [
            token
            for token in self.refresh_tokens
            if token["session_id"] == session["id"]
        ]
        for row in (session, *tokens):
            revoke(row, request, reason)


def find(rows, **filters):
    return next((row for row in rows if filters.items() <= row.items()), None)


def has_valid_machine_uid(request):
    return 1 <= len(request["machine_uid"].encode()) <= 255


def new_row_fields(request, ttl_hours=0):
    now = request["requested_at"]
    ttl = timedelta(hours=ttl_hours)
    return {"id": request["request_id"], "created_at": now, "expires_at": now + ttl}


def revoke(row, request, reason):
    if not row.get("revoked_at"):
        row |= {"revoked_at": request["requested_at"], "revoked_reason": reason}
