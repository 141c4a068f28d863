"""Structured Streaming jobs that keep a store up to date as files arrive.

No job sets a watermark, because reports can arrive years late and must still be included.
"""
