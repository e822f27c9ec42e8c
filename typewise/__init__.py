"""Typing-practice analytics on Spark.

Daily speed, accuracy and latency trends with rolling means, per-key
statistics with a weakness score, the keys most in need of practice, and the
imports that keep the raw lesson and key store current, all as DataFrame and
Structured Streaming jobs grouped per typist.
"""
