"""The jobs: one function per question, each a lazy DataFrame plan."""
