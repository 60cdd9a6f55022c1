"""The device dimension, device history and network topology."""
