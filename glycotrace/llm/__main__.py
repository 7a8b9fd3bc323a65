from glycotrace.llm.cli import main

main()
