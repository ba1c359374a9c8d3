"""Match summaries: LLM prompts, a rule-based summarizer, and claim validation."""
