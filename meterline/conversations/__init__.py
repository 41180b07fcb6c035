"""Reconstruct sessions, messages and tool calls from the conversation history resent with every call."""
