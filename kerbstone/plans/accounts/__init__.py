"""Users, machines, login sessions and refresh tokens.

Requests are evaluated with set-based joins and aggregations. The result is the same as processing
them sequentially in ``moment`` order: by timestamp, then by request id.
"""
