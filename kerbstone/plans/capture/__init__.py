"""Producer-side capture: turning memory pages and user files into events with session and identity."""
